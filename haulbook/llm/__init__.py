"""Text corpus preprocessing for language model training: cleaning, deduplication and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
process each text in full, treat null text as empty, and ignore other columns regardless of name.
"""
