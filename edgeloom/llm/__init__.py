"""Prepare language model training data from a document corpus.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column; some also use
``lang`` and ``source``. Other columns are passed through, unless an output column of the same name
overwrites them. Nothing else in the library imports this package.
"""
