"""Preparing text corpora for language models: filtering, deduplication, mixing and tokenising."""
