"""Column expressions for text, listings, JSON and vectors."""
