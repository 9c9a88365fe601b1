"""Column expressions and the functions that run in Python workers."""
