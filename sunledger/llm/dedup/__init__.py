"""Deduplication of near-duplicate embeddings, near-duplicate texts and repeated substrings."""
