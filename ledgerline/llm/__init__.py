"""Preparation of training text at scale: deduplication, decontamination,
filtering, sharding and packing of document tables."""
