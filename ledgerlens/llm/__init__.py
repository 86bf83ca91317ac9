"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its general interface; ``queries`` applies
them to the tables ``documents``, ``benchmark``, ``pages`` and ``labels``.
"""
