"""Operators that prepare web text for training language models.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies them
to the tables of a data folder.
"""
