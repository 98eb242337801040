"""Preparing text corpora for language-model training: cleaning, filtering, mixing, formatting, sharding."""
