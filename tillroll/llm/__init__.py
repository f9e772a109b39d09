"""Operators that prepare text corpora, embeddings and web addresses for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to a folder of Parquet tables.  Nothing outside this subpackage imports it.
"""
