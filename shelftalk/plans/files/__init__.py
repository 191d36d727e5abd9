"""Load and export CSV and JSON files."""
