"""Text corpus preparation for language-model training: cleaning, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
preserve all other columns regardless of name. Nothing else in the library imports this package.
"""
