"""Column expressions shared by the operators: text, author lists and hashing."""
