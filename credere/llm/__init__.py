"""Preparation of training text at scale: web archives, filtering, deduplication, mixing, packing."""
