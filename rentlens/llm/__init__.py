"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents (or conversations);
``jobs`` applies them to a folder of tables.
"""
