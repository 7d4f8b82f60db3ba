"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, text is never truncated, duplicate rows produce duplicate
results, empty input produces empty output, and extra columns are ignored regardless of
their names.
"""
