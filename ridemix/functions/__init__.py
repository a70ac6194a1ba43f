"""Column expressions for bucketing, date arithmetic, exact percentages and CSV parsing."""
