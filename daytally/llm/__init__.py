"""Preparation of training text for language models.

Each module holds one operator over a table of documents: a row per document
with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. The modules
ending in an operator's name take DataFrames and parameters; ``queries`` has a
ready-to-run report per operator over a folder of tables.
"""
