"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. Null text is treated as an empty string. Rows with a null
ID are dropped because they cannot be referenced. Extra columns are ignored, regardless of name.
Empty input produces empty output. Nothing else in the library depends on this package.
"""
