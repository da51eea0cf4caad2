"""Column expressions: parsers, rounding and formatting built from Spark's own functions."""
