"""Preparation of text corpora for language models: cleaning, deduplication, mixing, tokens, search."""
