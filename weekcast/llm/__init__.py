"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents (or embeddings, conversations):
scoring, deduplication, decontamination, token counting, packing and rendering. They take and
return DataFrames, keep whole texts, and never gather a corpus on one machine; models that are
fitted are fitted on a bounded sample whose size is a parameter.
"""
