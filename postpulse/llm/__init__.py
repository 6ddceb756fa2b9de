"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (others are ignored, so
they may have any name) and returns a new DataFrame; ``queries`` applies them to stored tables.
"""
