"""End-to-end plans: named queries over a folder of input tables, and the
jobs that write the raw, clean, fact and report tables."""
