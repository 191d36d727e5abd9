"""Staging jobs that profile raw reviews and products and build the clean review table."""
