"""Column expressions composed of Spark's built-in functions. None of them raises on invalid values."""
