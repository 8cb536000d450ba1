"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to the ``documents`` and ``conversations`` tables of a collection.
"""
