"""Operators that prepare web-scale text for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to whole ``documents`` and ``pages`` tables.
Nothing else in the library imports this subpackage.
"""
