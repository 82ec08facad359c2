"""Column expressions shared by the operators: itemset text and ordering helpers."""
