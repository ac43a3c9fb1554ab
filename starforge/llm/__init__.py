"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, conversations or
pages; ``jobs.py`` applies them to whole tables. Nothing else in the library
imports this package.
"""
