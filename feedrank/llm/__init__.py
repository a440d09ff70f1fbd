"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own parameters, and one job that applies it to a table
folder.  Nothing outside this package imports it.
"""
