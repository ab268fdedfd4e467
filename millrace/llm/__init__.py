"""Training corpus preparation for language models: cleaning, deduplication, mixing and packing.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns; vector operators take one
with ``vec_id`` and ``embedding``. Other columns never affect the result. Nothing else in the
library imports this package.
"""
