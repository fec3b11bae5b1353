"""Column expressions composed of Spark built-ins. None raises on invalid input unless the caller opts in."""
