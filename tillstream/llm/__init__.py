"""Operators for preparing language-model training data: search, quality, duplicates, mixing, packing, storage."""
