"""Generic DataFrame transformations that take column names as arguments and contain no racing-specific logic."""
