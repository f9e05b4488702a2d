"""Table retrieval for report requests: embedding, indexing, search and hit expansion.

A vector table has a unique ``id`` and an ``embedding``; any other columns are passed through.
"""
