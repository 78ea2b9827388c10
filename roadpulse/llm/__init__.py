"""Preparation of text corpora for training: near copies, personal data, secrets, quality, mixing, tokens."""
