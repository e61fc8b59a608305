"""Preparation of text corpora for language-model training: duplicates, contamination, secrets, quality, shards."""
