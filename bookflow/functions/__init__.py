"""Column expressions shared by the jobs: text rules, time formats, opening hours."""
