"""Preparing text corpora for training language models.

Each module holds one operator, a function from DataFrames to a DataFrame,
and the query that applies it to a folder of tables. Nothing else in the
library depends on this package.
"""
