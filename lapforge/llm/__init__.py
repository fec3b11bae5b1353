"""Operators that prepare a text corpus for training language models.

Each module implements one operator as DataFrame transformations. ``queries`` applies them to a directory of
tables. ``texts``, ``frames``, ``components`` and ``numerics`` contain shared helpers.
"""
