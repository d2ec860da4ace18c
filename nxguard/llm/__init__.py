"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder. Nothing outside this package imports it.
"""
