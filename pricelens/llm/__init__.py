"""Operators that prepare text corpora for training: quality, duplicates, formatting, mixing."""
