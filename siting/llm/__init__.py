"""Preparing text corpora for language-model training: scanning, deduplication, scoring, mixing, packing."""
