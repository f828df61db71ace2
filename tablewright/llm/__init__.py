"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (any id column, any
text column): quality rules, token files, sharding, near-duplicates, benchmark
leaks, licenses, toxicity, secrets, token counts and sequence packing.
``jobs`` applies them to the ``documents`` table of a data folder.
"""
