"""Reports on ratings by product, category and reviewer."""
