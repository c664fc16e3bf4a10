"""Data sources: landing zone tables, JSON files, HTTP APIs and relational databases."""
