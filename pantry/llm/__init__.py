"""Preparation of text corpora for language-model training: cleaning, deduplication,
tokenization and packing of documents, formatting of conversations and vector search.

Every operator takes and returns DataFrames. :mod:`pantry.llm.jobs` applies them to the
tables ``documents``, ``conversations``, ``embeddings`` and ``labels`` of a data folder.
"""
