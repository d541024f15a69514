"""Column expressions, word lists and vectorised statistical functions."""
