"""Preparation of text corpora for language-model training: filters, deduplication, tokenising and packing."""
