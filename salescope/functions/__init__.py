"""Column-level helpers: exact percentages, text cleaning, calendar arithmetic."""
