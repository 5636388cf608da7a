"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- Each input row, including duplicates, produces one output row. Empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Input columns are passed through, except that an output column replaces one of the same name.
- Models are fitted on a bounded sample of labelled rows; all other statistics cover every row.
- Intermediate tables are written to the shared directory `spark.checkpoint.dir`, so they survive
  executor loss.
"""
