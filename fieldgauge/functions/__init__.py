"""Column expressions for keys, labels, timestamps, JSON and compression."""
