"""Column expressions for match dates, outcomes, labels and statistics."""
