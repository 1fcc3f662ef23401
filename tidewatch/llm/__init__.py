"""Preparation of text corpora for language-model training, at cluster scale."""
