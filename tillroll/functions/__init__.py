"""Column expressions shared by the operators: exact money, rounding, parsing, formatting."""
