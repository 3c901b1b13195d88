"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and token files.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. They read other columns only when explicitly
configured to, so additional columns may have any name. Null text is treated as an empty string.
"""
