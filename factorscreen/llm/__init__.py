"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or pages) and
works on whole texts; ``jobs`` applies them to a data folder.
"""
