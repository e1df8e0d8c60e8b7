"""DataFrame transformations that work on any table and reference columns by name."""
