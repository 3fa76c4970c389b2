"""Operators for preparing text corpora: near-copy groups, repeated passages,
personal data, secrets, quality, toxicity, page text, benchmark leaks,
tokenizing and sharding."""
