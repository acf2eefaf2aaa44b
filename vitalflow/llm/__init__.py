"""Operators for preparing the training text of language models.

Each module holds one operator with a general interface; ``queries`` applies them to the
``documents``, ``labels`` and ``embeddings`` tables. Nothing else in the package imports
this subpackage.
"""
