"""Operators that prepare web text, vectors and archives for training language models."""
