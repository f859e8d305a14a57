"""Column expressions that use only Spark built-ins and ignore the session time zone."""
