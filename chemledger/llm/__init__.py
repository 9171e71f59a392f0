"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Each input row produces one output row, and empty input produces empty output.
- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is a valid id and sorts last. Rows with the same id and text are the same
  document and get identical results; rows that share only an id are different documents.
- Other columns never affect the result. When an operator adds columns to its input, they
  overwrite existing columns with the same name.
"""
