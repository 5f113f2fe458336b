"""Preparing training text for language models: one module per operation.

``jobs`` holds the named jobs over the ``documents`` and ``embeddings``
tables; the other modules hold the operations, which take and return
DataFrames and know nothing of folders.
"""
