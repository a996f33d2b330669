"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface and one
``run_...`` function that applies it to a raw table with production settings.
"""
