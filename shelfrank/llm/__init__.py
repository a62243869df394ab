"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

Every operator takes a DataFrame with a long ``doc_id`` and a string ``text``, and handles edge cases the same way:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null ``doc_id`` are dropped, since no result could reference them.
- Rows are deduplicated by ``doc_id``, keeping the row with the lexicographically greatest text.
- Empty input produces an empty result with the usual schema.
- Extra columns never interfere with an operator, regardless of their names.
"""
