"""Top-N selection and deduplication by key, such as keeping the latest version of an entry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark runs a bounded ``row_number`` as a group limit on both sides of the shuffle, for ``n``
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``. Each task shuffles at most ``n`` rows
    per key, so a hot key does not cause a skewed partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``."""
    return first_n_per_key(df, keys, order, 1, "_position").drop("_position")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col``."""
    return first_per_key(df, keys, F.desc(version_col))
