"""Preparing text for language-model training: scoring, filtering, deduplication, tokens, chat formats."""
