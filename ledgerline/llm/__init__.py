"""Preparation of text corpora for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
corpus tables (``documents``, ``pages``, ``benchmark``, ``conversations``,
``labels``).  Nothing else in the library imports this subpackage.
"""
