"""Typed loading of the booking tables, file listings and export sinks."""
