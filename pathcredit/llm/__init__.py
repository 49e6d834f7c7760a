"""Operators that turn a raw crawl into training data for language models.

Nothing else in the library imports this subpackage. Operators read only their documented columns,
so extra input columns never collide with internal ones. Empty input produces empty output.
"""
