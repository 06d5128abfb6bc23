"""Preparation of text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, plus the
ready-to-run job over the tables ``documents``, ``pages``, ``benchmark``,
``labels`` or ``conversations`` in a data folder.
"""
