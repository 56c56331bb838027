"""Operators that turn web text into training data: filters, duplicate
removal, redaction, mixing, sharding and packing.

Every operator takes DataFrames and column names.  ``queries`` applies each
one to the ``documents`` or ``pages`` table with production settings.
"""
