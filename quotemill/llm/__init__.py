"""Operators that turn raw documents into training data for language models.

Documents are DataFrames with `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- there is one output row per input row, even for duplicate rows and duplicate or null ids;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of their names, and filtering operators pass them through unchanged.
"""
