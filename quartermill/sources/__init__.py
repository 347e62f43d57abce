"""Table schemas, readers and writers, and scratch storage for intermediate results."""
