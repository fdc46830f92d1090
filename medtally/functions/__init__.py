"""Column expressions and small helpers built from ``pyspark.sql.functions``."""
