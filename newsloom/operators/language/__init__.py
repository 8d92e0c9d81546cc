"""Tokenization, part-of-speech tagging and named entity recognition."""
