"""Reports on logged time. They take the timed entries of ``daybook.staging.entries``."""
