"""Operators and jobs that prepare text, pages and vectors for training language models."""
