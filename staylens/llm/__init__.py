"""Preparing training data for language models: text extraction, filters, near-duplicates, mixing, formatting, tokens."""
