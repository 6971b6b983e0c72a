"""Operators that turn web pages and raw documents into training data for language models.

All operators follow the same conventions. Each reads only the columns it names, so other input
columns cannot collide with its own. Each returns one output row per input row, including duplicate
rows and null ids, unless its docstring says otherwise. Null text is treated as empty, and text is
never truncated. Empty input produces empty output. Nothing else in the library imports this package.
"""
