"""Preparation of training text: cleaning, near-duplicates, search, mixing and packing."""
