"""Joins, row numbering and graph traversal for tables with skewed keys."""
