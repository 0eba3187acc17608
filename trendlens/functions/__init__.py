"""Column expressions shared by the operators (numbers, text, time)."""
