"""Row count reconciliation across a lake's stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_lines import EMPTY_SCHEMA
from daybook.operators.records import split_records
from daybook.sources.lake import Lake

_STORES = ("raw", "columnar", "bronze")


def reconcile(lake: Lake) -> DataFrame:
    """Return daily row counts for the raw zone, columnar zone and bronze table, with a ``state``.

    The state is ``emptied`` if the raw zone has no rows but the columnar zone still does,
    ``unconverted`` if the raw and columnar counts differ, ``unpublished`` if the columnar and
    bronze counts differ, and otherwise ``in_step``.
    """

    def tag_with_store(store: str, df: DataFrame) -> DataFrame:
        return df.select("load_day", F.lit(store).alias("store"))

    tagged_df = tag_with_store("raw", split_records(lake.raw.read(), EMPTY_SCHEMA))
    tagged_df = tagged_df.union(tag_with_store("columnar", lake.columnar.read()))
    if lake.bronze.exists():
        tagged_df = tagged_df.union(tag_with_store("bronze", lake.bronze.read()))

    counts = [
        F.count_if(F.col("store") == store).alias(f"n_{store}") for store in _STORES
    ]
    n_raw, n_columnar, n_bronze = [F.col(f"n_{store}") for store in _STORES]
    state = (
        F.when((n_raw == 0) & (n_columnar > 0), "emptied")
        .when(n_raw != n_columnar, "unconverted")
        .when(n_columnar != n_bronze, "unpublished")
        .otherwise("in_step")
    )
    return tagged_df.groupBy("load_day").agg(*counts).withColumn("state", state)
