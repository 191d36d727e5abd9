"""Extracting products and reviews from landed API responses."""
