"""Skew-resistant running aggregates that avoid sorting all rows of a key in one task.

An ordered window sends all rows of a key to one task, and one account can make up a third of the
table. Instead, each key's rows are split into consecutive blocks, such as days. Each block is
pre-aggregated to a single row, a small window over those rows computes the prefix aggregate of the
preceding blocks, and then all blocks are scanned in parallel.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

RunningAggregate = tuple[Callable[[Column], Column], Column]

HOT_KEY_ROWS = 10_000
_SAMPLED_ROWS_OF_HOT_KEY = 100
_MAX_LISTED_KEYS = 1_000


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: str | None,
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over the preceding rows of the same key, sorted by ``order``.

    ``folds`` maps each output column to ``(aggregate, value)``. The aggregate must be able to
    merge its own partial results: ``sum``, ``min`` or ``max``. The first row of a key gets null.
    To get the previous row, take the ``max`` of a struct that starts with the ordering columns.

    The ``block`` column must be non-decreasing in ``order``. Pass None to use a single window
    partition per key, which is cheaper for keys that are not hot.
    """
    values_df = df.withColumns({name: value for name, (_, value) in folds.items()})

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(F.col(name)).over(preceding)
            for name, (agg_func, _) in folds.items()
        }

    if block is None:
        return values_df.withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(*order))
        )

    block_prefixes_df = (
        values_df.groupBy(*keys, block)
        .agg(
            *[
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in folds.items()
            ]
        )
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy(block)))
    )
    block_window = Window.partitionBy(*keys, block).orderBy("_is_row", *order)
    return (
        values_df.withColumn("_is_row", F.lit(True))
        .unionByName(
            block_prefixes_df.withColumn("_is_row", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns(aggregate_preceding(block_window))
        .filter("_is_row")
        .drop("_is_row")
    )


def find_hot_keys(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate for keys with roughly ``hot_rows`` rows or more, or None if none exist.

    Counts are estimated from a sample of the key column, which must not be null. The result only
    selects between two exact plans, so if there are too many hot keys to list, every key is
    treated as hot.
    """
    fraction = min(1.0, _SAMPLED_ROWS_OF_HOT_KEY / hot_rows)
    key_counts_df = (
        df.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    )
    hot_keys = key_counts_df.filter(F.col("count") >= hot_rows * fraction).take(
        _MAX_LISTED_KEYS + 1
    )
    if len(hot_keys) > _MAX_LISTED_KEYS:
        return F.lit(True)
    return F.col(key).isin([row[key] for row in hot_keys]) if hot_keys else None
