"""Operators for preparing text corpora for language-model training.

Nothing else in the library imports this subpackage. Every operator takes and
returns DataFrames, keeps all rows unless dropping is its purpose, and can be
used on its own; ``jobs`` applies each of them to the tables of a data folder.
"""
