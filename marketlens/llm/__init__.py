"""Preparation of text corpora for language-model training: filtering, deduplication, redaction, encoding, packing, sharding and search."""
