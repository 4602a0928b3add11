"""Operators that turn web pages, documents and conversations into training data for language models.

Nothing else in the library imports this subpackage. Unless its docstring says otherwise, an operator returns its
input rows with its output columns added, replacing any input column of the same name.
"""
