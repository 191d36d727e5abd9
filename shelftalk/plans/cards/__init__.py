"""Extracting product cards and prices from landed HTML listing pages."""
