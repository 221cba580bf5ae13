"""Column expressions: money in cents, dates, numbers, text and JSON."""
