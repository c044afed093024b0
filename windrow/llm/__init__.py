"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns unless documented, so additional
columns may have any name. Null text is treated as an empty string, and empty input produces an empty result.
"""
