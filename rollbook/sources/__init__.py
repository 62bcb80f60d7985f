"""Table I/O for raw extracts, stores and scratch space."""
