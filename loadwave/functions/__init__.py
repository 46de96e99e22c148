"""Column expressions and parameter objects shared by the operators."""
