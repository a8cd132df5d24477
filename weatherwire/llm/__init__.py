"""Operators for preparing training text: finding personal data, near copies and
repeated passages, scoring quality, extracting page text, tokenizing, packing and
sharding, and vector search. Nothing else in the library imports this package."""
