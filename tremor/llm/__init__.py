"""Operators that prepare training text at scale: filtering, deduplication, tokens, packing.

Each module holds one operator as a function over DataFrames. ``queries`` applies them to the
stored tables. Nothing outside this package imports it.
"""
