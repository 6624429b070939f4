"""Corpus preparation for language-model training: near-duplicates, quality, search, secrets, mixing, packing."""
