"""Whole flows composed from the operators, each runnable from a session and a data folder."""
