"""Preparation of text for language-model training: quality, duplicates, secrets, mixing, tokens."""
