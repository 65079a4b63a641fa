"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are carried along where a
result has a row per document, and a column that is named like a result is replaced by it. An empty table gives an
empty result. Malformed UTF-8 stays as it is where bytes are compared, and is U+FFFD where characters are read.
Nothing else in the library depends on this package.
"""
