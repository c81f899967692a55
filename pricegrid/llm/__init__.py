"""Preparation of language-model training data: filters, deduplication, tokens, shards and packing.

Every module holds one operation over a table of documents, URLs or chat turns.
``queries`` applies them to a folder of ``<table>.parquet`` files.
"""
