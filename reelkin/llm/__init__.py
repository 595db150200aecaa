"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame with ``doc_id`` and ``text``. The rest of the library does not
depend on this package.
"""
