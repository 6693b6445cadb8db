"""Data sources and sinks: HR extracts, result tables, CSV files and relational databases."""
