"""Column expressions that use only Spark built-in functions and are independent of the session time zone."""
