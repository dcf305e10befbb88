"""Preparing text corpora: deduplication, cleaning, tokenising, filtering, archives.

Every operator takes DataFrames and column names and returns a DataFrame; the
functions in ``queries`` apply them to the tables of one folder.
"""
