"""Text corpus preparation for language models: filtering, deduplication, tokenization, packing and vector search.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators
that add columns preserve the input columns, overwriting only those with the same name as an output.
"""
