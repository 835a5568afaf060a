"""End-to-end warehouse pipelines: initial load, daily run, backfill and reload."""
