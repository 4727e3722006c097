"""Racing results pipeline and reports on PySpark."""
