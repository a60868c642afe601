"""Operators that prepare a text corpus for training language models.

All operators take and return DataFrames and follow these conventions:

- Documents have an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty.
- Each input row produces one output row, unless filtering is documented. Duplicate rows get identical results.
- Other columns pass through, including nulls. A result column overwrites any input column of the same name.
- Empty input produces an empty result with the usual output columns.
"""
