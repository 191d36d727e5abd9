"""Readers and writers for landed tables, CSV, JSON and HTML files, job outputs and scratch data."""
