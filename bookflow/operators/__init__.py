"""DataFrame -> DataFrame operators, grouped by the part of the workshop they serve."""
