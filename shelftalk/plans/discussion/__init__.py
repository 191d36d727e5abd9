"""Reports on forum threads, authors and communities."""
