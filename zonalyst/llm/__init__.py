"""Corpus preparation for language-model training: filtering, deduplication, encoding, sharding."""
