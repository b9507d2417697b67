"""Operators that prepare a text corpus for training a language model.

Most take a DataFrame with an ID column and a text column, specified by the ``id_col`` and
``text_col`` arguments. Nothing else in the library depends on this package.
"""
