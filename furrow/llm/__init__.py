"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns listed
in its docstring, so other columns can have any name. Columns in ``carry`` are passed through to the
output, unless the operator adds a column with the same name. Null text is treated as empty, invalid
UTF-8 bytes are decoded as U+FFFD, and empty input produces empty output.

Nothing else in the library imports this package.
"""
