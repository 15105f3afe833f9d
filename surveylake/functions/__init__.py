"""Column expressions (Column -> Column) built only from Spark's built-in functions."""
