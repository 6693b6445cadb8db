"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenisation.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column; web pages have ``page_id``, ``url`` and
``html``; embeddings have ``vec_id`` and ``embedding``. Unless documented otherwise, all operators handle edge cases
the same way:

- Null text is treated as an empty string. Long texts are not truncated.
- Each input row produces one output row, so duplicate rows produce duplicate results. Null ids are preserved.
- Empty input produces an empty DataFrame with the usual output schema.
- Extra columns are never read, regardless of name. Operators that return documents pass them through unchanged.
"""
