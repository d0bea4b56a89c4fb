"""Data quality checks and reports of failing rows."""
