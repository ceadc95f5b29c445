"""Operators that prepare text, pages and vectors for model training.

Each module holds one operator; :mod:`quadrel.llm.jobs` runs them on the tables
of an export folder.
"""
