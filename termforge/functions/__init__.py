"""Column expressions shared by the operators: tokens, integers, number text."""
