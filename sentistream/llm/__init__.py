"""Operators that turn a raw document table into training data for language models.

Each module holds one operator with its own interface over DataFrames; the
functions in ``queries`` apply them to whole tables of a folder.
"""
