"""Column expressions shared by the operators, implemented with built-in Spark functions only."""
