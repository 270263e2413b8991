"""Preparation of text corpora for training language models.

Each module is one operator on a table of texts: near-duplicate and boilerplate
removal, main-text extraction, quality rules and scores, web archives, chat formatting,
language-model scores, benchmark decontamination and sequence packing.  ``jobs`` applies
them to whole tables.
"""
