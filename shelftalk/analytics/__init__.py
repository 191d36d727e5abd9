"""Reports built as DataFrame transformations. ``clean_reviews`` is the cleaned review table."""
