"""Column expressions used by the operators, all built from Spark built-ins."""
