"""Corpus preparation for language model training: filtering, deduplication, tokenization and data layout."""
