"""Site, page and search query performance reports built from the fact table."""
