"""Operators that turn a text corpus into training data for language models.

They read documents from the columns `doc_id` (integer) and `text`. The pricing modules do not depend on them.
"""
