"""Column expressions built from Spark built-ins: text rules and window arithmetic."""
