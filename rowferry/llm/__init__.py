"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text`` column.
They read no other columns unless documented, so extra columns may have any name.
"""
