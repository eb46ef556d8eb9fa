"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a ``documents``, ``pages`` or ``benchmark``
table; ``queries`` applies them with production settings to a data folder.
Nothing else in the package imports this subpackage.
"""
