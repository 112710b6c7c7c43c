"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns of a DataFrame. Those that return documents
pass all other columns through, overwriting any that share a name with an output column.
"""
