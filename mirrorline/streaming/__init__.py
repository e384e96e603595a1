"""Structured Streaming jobs: continuous sync, streaming user dedup and run status."""
