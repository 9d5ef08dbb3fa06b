"""Data sources and sinks: input tables, export directories, and published and scratch tables."""
