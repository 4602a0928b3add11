"""Readers and parsers that convert files and text lines into typed DataFrames.

A parser takes a DataFrame with a ``line`` column and passes through its other columns, such as ``line_id``. Each
format has a ``classify_*`` function, which returns every line with a rejection ``reason`` (null for valid lines), and
a ``parse_*`` function, which returns the valid records and handles the rest according to its ``bad_lines`` policy.
"""
