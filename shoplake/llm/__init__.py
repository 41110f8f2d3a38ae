"""Text preprocessing for language-model training: score, filter, deduplicate, count, pack, archive.

Operators take `docs` with an integer `doc_id` and a string `text`, and handle edge cases
consistently:

- Null text is treated as empty, and text is never truncated.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Ties are broken by the smallest `doc_id`.
- Each row is a document, even with a null or duplicate `doc_id`. Operators that produce
  cross-document references describe how they handle such rows.

Nothing else in the library imports this package.
"""
