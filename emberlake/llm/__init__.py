"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames and names its columns in its docstring.  A null
text counts as empty unless stated otherwise, and columns an operator does not name are
ignored, so extra columns never clash with its own.
"""
