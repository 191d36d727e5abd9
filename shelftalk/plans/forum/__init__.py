"""Extract forum posts and their comments."""
