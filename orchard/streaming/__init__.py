"""Structured Streaming versions of the cleaning, upsert and scoring jobs."""
