"""Normalization of the free-text fields in entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_activity_name(description: Column) -> Column:
    """Lowercase the description, then collapse and trim its whitespace."""
    return F.trim(F.regexp_replace(F.lower(description), r"[ \t\r\n]+", " "))


def normalize_tags(tags: Column) -> Column:
    """Lowercase, trim and deduplicate tags, dropping empty ones."""
    cleaned = F.transform(tags, lambda tag: F.trim(F.lower(tag)))
    return F.array_distinct(F.filter(cleaned, lambda tag: tag != ""))


def extract_distinct_words(text: Column) -> Column:
    """Return the distinct lowercased words of ``text`` in order, or an empty array for null."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)
    )
    return F.array_distinct(words)
