"""Preparation of text corpora for training language models.

Each module holds one operation over a table of documents or pages:
de-duplication, decontamination, toxicity scoring, licence search, packing,
training-order shards and web archives. ``jobs`` binds them to a data folder.
"""
