"""Structured Streaming jobs: the canonical table, station status and request
validation kept current as rows arrive, with progress and state in checkpoints."""
