"""Structured Streaming jobs: clip batches and catalog scans processed as they arrive."""
