"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. All of its operators share these conventions:

- A document has ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
- There is one output row per input row, unless documented otherwise. Ids may be null or duplicated.
- An operator that adds columns overwrites input columns with the same names and passes all others through.
- Empty input produces an empty result with the usual schema.
"""
