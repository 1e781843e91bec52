"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Each operator selects only its documented input
columns, so extra columns never cause name collisions. Empty input produces empty output.
"""
