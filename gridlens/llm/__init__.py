"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. :mod:`gridlens.llm.jobs` applies each operator
to the stored tables.
"""
