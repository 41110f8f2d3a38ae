"""Column expressions for casts, JSON, CSV and time arithmetic."""
