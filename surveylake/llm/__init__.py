"""Preparation of language-model training data: URL rules, tokens, duplicates, mixing, text extraction.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the ``documents``, ``pages`` and ``conversations`` tables of a folder.
"""
