"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; nothing
else in the library imports this subpackage. ``queries`` applies every
operator to a folder of stored tables.
"""
