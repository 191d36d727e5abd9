"""Text analytics reports on products and brands."""
