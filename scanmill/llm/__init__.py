"""Operators that turn raw text and web pages into training data for language models.

Documents are rows with a ``text`` column and, where documented, a 64-bit ``doc_id``. Operators never truncate their
input text and return empty output for empty input. Those that add columns overwrite columns of the same name and
preserve the rest; those that return a new table ignore all but their documented input columns.
"""
