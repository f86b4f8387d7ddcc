"""Column builders: pure expressions over columns, evaluated inside Spark."""
