"""Operators that turn a table of raw documents into training data for language models.

Each module holds one operator as functions on DataFrames. Tables of documents have the columns
``doc_id`` (integer), ``text`` and, where an operator names them, ``source`` or ``lang``; any
other column is carried along or ignored as the operator's docstring says.
"""
