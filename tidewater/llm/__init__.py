"""Preparing text corpora for training language models, at cluster scale."""
