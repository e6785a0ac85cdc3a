"""Structured Streaming jobs: staging ingestion and continuous curation."""
