"""Preparation of language-model training data: quality, privacy, duplicates, mixing, encoding, search."""
