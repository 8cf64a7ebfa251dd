"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they treat null text as empty, never truncate text, ignore all other columns regardless of name, and
return an empty result for empty input. Nothing else in the library imports this package.
"""
