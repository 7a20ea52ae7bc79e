"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface; ``jobs`` applies them
to the text tables of a data folder.  Nothing outside this subpackage imports it.
"""
