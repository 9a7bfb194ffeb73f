"""Jobs that write: ingest, L1 enrichment, view publishing and the full cycle."""
