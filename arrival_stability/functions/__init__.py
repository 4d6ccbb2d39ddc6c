"""Column expressions for timestamps, JSON values, text and trust grades."""
