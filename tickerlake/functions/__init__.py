"""Column expressions for value parsing, name handling and aggregation."""
