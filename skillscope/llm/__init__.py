"""Operators that turn a raw document corpus into language-model training data.

Every module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of one landing folder.  Nothing outside
this package imports it.
"""
