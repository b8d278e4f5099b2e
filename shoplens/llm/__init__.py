"""Preparing text corpora for language-model training: duplicates, personal data, leaks, quality and mixing."""
