"""Spark jobs for product reviews, shop catalogs and forum discussion."""
