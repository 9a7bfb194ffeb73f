"""Structured Streaming versions of ingest, L1 enrichment and log decoding."""
