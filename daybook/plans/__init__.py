"""Ingestion jobs (plan, extract, convert and publish) and lake repair jobs."""
