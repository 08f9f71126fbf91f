"""End-to-end jobs: each reads a folder of raw landed tables and returns a result DataFrame."""
