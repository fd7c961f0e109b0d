"""Operators that turn a corpus of documents into training data.

They follow two conventions. Per-document operators return every input row with added columns,
overwrite input columns of the same name, and treat null text as empty. Cross-document operators
read only the specified columns.

Nothing else in the library imports this package. It requires the ``llm`` extra.
"""
