"""Operators for preparing language-model training corpora.

Each module holds one operator over DataFrames.  Nothing else in the library
imports this subpackage.
"""
