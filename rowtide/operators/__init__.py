"""DataFrame transformations for change records."""
