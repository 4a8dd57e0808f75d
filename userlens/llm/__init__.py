"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames
with its own parameters, and beside it the query that applies it to the
corpus tables (``documents``, ``pages``, ``benchmark``, ``labels``,
``conversations``) in a folder.
"""
