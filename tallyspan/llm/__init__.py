"""Operators that prepare text, embeddings and conversations for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. An operator that adds columns overwrites existing
columns of the same name and leaves all others unchanged. Nothing else in the library imports this package.
"""
