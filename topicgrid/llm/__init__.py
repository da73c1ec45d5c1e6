"""Preparation of text corpora for language models: cleaning, de-duplication, scoring, encoding."""
