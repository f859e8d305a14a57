"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. All operators follow three conventions:

- Null text is treated as an empty string.
- Added columns overwrite existing columns of the same name; all other columns are preserved.
- Intermediate tables are written to the directory in ``spark.checkpoint.dir``, and tasks are
  deterministic on retry, so losing an executor affects only the run time.
"""
