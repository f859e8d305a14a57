"""Incremental jobs built on Structured Streaming.

Each run processes the data that has arrived since its last checkpoint, and then stops.
Batches are idempotent, so a restart neither loses nor duplicates rows. Late data is never
dropped, and results do not depend on batch boundaries or arrival order.
"""
