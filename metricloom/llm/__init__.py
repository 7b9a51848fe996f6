"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this subpackage. Its built-in jobs are in ``metricloom.llm.jobs``.
"""
