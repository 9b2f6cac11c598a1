"""Corpus preparation for language-model training: filters, duplicates, scores and mixtures."""
