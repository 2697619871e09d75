"""Operators for preparing training text: packing, deduplication, tokenizing, classifiers, cleaning and archives."""
