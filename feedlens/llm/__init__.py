"""Preparing documents as language-model training data: filters, near-copies, mixing, shards, token counts."""
