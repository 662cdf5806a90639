"""Column expressions. All are built from native Spark functions and are independent of the session time zone."""
