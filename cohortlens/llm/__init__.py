"""Operators for preparing LLM training data from a raw text corpus. See README.md in this package for details."""
