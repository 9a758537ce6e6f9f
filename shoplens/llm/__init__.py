"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator; ``queries`` applies them to a data directory.
Nothing else in the library depends on this package.

Unless documented otherwise:

- Operators read only their documented columns, so extra columns never cause name collisions.
- Null text is treated as an empty string, and long texts are never truncated.
- Documents are keyed by ``doc_id`` and ``text_hash``. Rows with a null or duplicate id are treated
  as distinct if their texts differ, and get the same result if their texts are equal.
- Empty input produces an empty result with the usual schema.
"""
