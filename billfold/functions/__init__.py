"""Column expressions that return null on invalid data instead of raising."""
