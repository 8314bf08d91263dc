"""Structured Streaming jobs: enrichment, rejects, accounts and loading."""
