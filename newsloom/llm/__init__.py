"""Text corpus preparation for language model training: filtering, deduplication and encoding.

The operators take a DataFrame with `doc_id` and `text` and share these rules:

- Every input row produces one output row, including duplicate rows and rows with a null id.
- Null text is treated as an empty string, and text is never truncated.
- Operators that add columns pass the input columns through, overwriting any with the same name as
  an output column. If a docstring lists the result columns, the result has only those columns.
- Empty input produces an empty DataFrame with the usual schema.
"""
