"""Incremental maintenance of return labels (micro-batch streams and batch merges)."""
