"""Operators that turn a raw corpus into training data for language models.

Each operator has its own module, and :mod:`fleetwear.llm.jobs` applies them to the input
tables. Nothing else in the library depends on this package.
"""
