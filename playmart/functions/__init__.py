"""Column expressions for strings, timestamps and other scalar values."""
