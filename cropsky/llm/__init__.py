"""Text and embedding preprocessing for language model training.

Operators expect documents with columns ``doc_id, text`` and vectors with ``vec_id, embedding``.
Extra columns are allowed. Where they are passed through, output columns overwrite any input columns
of the same name.
"""
