"""Column -> Column helpers built only from Spark's native expressions."""
