"""Column expressions: prices, calendar arithmetic, text, JSON lines and type conversion."""
