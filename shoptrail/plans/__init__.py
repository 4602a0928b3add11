"""Analytical queries, each a function that takes typed DataFrames and returns a DataFrame."""
