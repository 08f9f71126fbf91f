"""Incremental jobs: bar upserts, a live market snapshot and fundamentals ingest."""
