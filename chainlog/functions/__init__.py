"""Column expressions shared by the jobs (hex prefixes, pricing, time, ABI words)."""
