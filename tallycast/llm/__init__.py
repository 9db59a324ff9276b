"""Text corpus preparation for language-model training: scoring, deduplication, decontamination and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Input text is never truncated.
- Per-document operators add their columns to every row, replacing existing columns of the same name.
- Cross-document operators return only their own columns, one row per input row. Rows with a null ``doc_id`` cannot
  be identified and are skipped: they produce no result row, and the ``drop_*`` filters pass them through.
- Empty input produces an empty result with the usual schema.
"""
