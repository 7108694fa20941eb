"""Column expressions for text parsing, value cleaning, statistics and deterministic hashing."""
