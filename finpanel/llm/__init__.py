"""Preparation of text, page and embedding tables for language-model training.

Each module holds one operator over DataFrames; `jobs` applies them to stored
tables. Nothing outside this package imports it.
"""
