"""Operators that clean, deduplicate, tokenize and pack a corpus for training language models.

They take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. A *word*
is a run of characters other than ASCII whitespace. Nothing else in the library depends on them.
"""
