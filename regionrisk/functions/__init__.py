"""Column expressions for region codes, numbers, labels, dates, JSON, vectors and aggregates."""
