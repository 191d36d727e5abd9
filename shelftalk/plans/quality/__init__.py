"""Data quality checks and repairs for reviews and products."""
