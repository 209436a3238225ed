"""Column expressions for strings, dates, numbers, identifiers, row hashes and SQL text."""
