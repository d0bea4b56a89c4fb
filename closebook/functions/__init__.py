"""Column expressions for money, periods and dimension codes."""
