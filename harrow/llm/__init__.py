"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame, and
the job that applies it to the ``documents`` table of a data folder.
"""
