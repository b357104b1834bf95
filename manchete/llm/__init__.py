"""Text preprocessing for language model training: scoring, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Each text is processed in full. Task memory scales with the longest text, not with the row count.
- Operators that add columns preserve all rows, including duplicates and those with null IDs, and all other columns.
  An existing column with the same name as an output column is overwritten.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""
