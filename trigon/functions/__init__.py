"""Column expressions shared by the operators: hashing, parsing, scaling."""
