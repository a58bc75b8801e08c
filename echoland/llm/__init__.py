"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator as DataFrame transformations. ``queries`` applies them to landed
tables. Nothing else in the library depends on this package.
"""
