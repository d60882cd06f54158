"""Operators that prepare a text corpus for training language models.

Each module contains one operator, whose docstring describes its algorithm and edge cases.
``jobs`` applies them to the stored tables. Nothing else in the library imports this package.
"""
