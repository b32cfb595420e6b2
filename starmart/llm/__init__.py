"""Operators for preparing language-model training data: filtering, deduplication, mixing, tokenization, search."""
