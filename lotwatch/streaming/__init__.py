"""Structured Streaming versions of the extraction, price-state, upsert and monitoring jobs."""
