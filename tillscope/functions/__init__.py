"""Column expressions and the two small Python helpers (similarity ratio, syntax check)."""
