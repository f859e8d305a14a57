"""Approximate aggregates that use bounded-size sketches to avoid large shuffles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8 percent in at most 16 kB.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def summarize_days(loaded_entries: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of users and entries per ``load_day``."""
    # Hash the IDs first, because the sketch ignores empty strings.
    return loaded_entries.groupBy("load_day").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("users"),
        F.hll_sketch_agg(F.xxhash64("entry_id"), _HLL_LG_CONFIG_K).alias("entries"),
    )


def trailing_activity(summaries: DataFrame, n_days: int = 7) -> DataFrame:
    """Return trailing ``n_days`` row counts and user and entry estimates per summarized day."""
    lag = F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
    return (
        summaries.withColumn("lag", lag)
        .groupBy(F.date_add("load_day", "lag").alias("load_day"))
        .agg(
            F.min("lag").alias("lag"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("entries")).alias("approx_entries"),
        )
        .filter(F.col("lag") == 0)
        .drop("lag")
    )


def duration_quantiles(timed_entries: DataFrame) -> DataFrame:
    """Estimate duration percentiles per workspace, plus an overall row with a null workspace."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx("seconds", probabilities, _QUANTILE_ACCURACY)
    return timed_entries.rollup("workspace_id").agg(
        F.count("*").alias("n_entries"),
        *[
            quantiles[index].alias(f"p{p}_seconds")
            for index, p in enumerate(_PERCENTILES)
        ],
    )


def frequent_descriptions(
    entries: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the descriptions used by at least ``min_share`` of the entries that have one.

    A description whose share is less than ``tolerance`` below ``min_share`` may also be returned.
    The count error is at most ``tolerance / 2`` of the entries that have a description.
    """
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    # A frequent-items sketch that tracks m items has an error below 3 / m of the row count.
    max_items_tracked = max(top_k, math.ceil(3 / (tolerance / 2)))
    summary = entries.filter(F.col("description") != "").agg(
        F.count("*").alias("n_described"),
        F.expr(f"approx_top_k(description, {top_k}, {max_items_tracked})").alias(
            "most_used"
        ),
    )
    return (
        summary.select("n_described", F.inline("most_used"))
        .filter(F.col("count") >= threshold * F.col("n_described"))
        .select(
            F.col("item").alias("description"), F.col("count").alias("approx_entries")
        )
    )
