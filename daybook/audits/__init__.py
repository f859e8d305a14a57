"""Audits for each ingestion stage: API fetches, raw zone, payload and bronze table."""
