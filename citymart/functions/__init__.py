"""Column expressions: keys, casts, dates, addresses and distances."""
