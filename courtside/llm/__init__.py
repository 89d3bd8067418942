"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenisation.

A document table has ``doc_id`` and ``text`` columns. Operators read only the columns they specify, so other columns
may have any name. Null text is treated as empty, and IDs may be missing or duplicated.
"""
