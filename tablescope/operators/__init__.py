"""Operators: each takes a DataFrame and returns a lazy, tidy DataFrame."""
