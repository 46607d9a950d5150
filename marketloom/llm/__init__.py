"""Operators that turn a large text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, and ignore any other columns regardless
of name. The ``drop_*`` functions return the remaining rows with all columns preserved.
"""
