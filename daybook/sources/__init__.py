"""Data sources and sinks: the REST API, the lake zones, the warehouse and the run log."""
