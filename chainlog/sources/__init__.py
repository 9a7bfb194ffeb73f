"""Readers for landed tables and the block-partitioned store."""
