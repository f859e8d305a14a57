"""Daily ingestion of time entries from a REST API into a lakehouse, with downstream reports."""

__version__ = "0.1.0"
