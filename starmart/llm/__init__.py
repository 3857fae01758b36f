"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``)
and, at its end, a job that reads the table from a folder and applies the
operator with production parameters.  Nothing outside this package imports it.
"""
