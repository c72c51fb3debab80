"""Operators that prepare text for training language models.

This package builds on the library's shared helpers; the rest of the library does not depend on it.
"""
