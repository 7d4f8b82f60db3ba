"""Data sources and sinks: input tables, pages, CSV files and the warehouse."""
