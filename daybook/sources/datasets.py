"""Helpers for reading plain Parquet inputs and creating small control tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per day, that needs no Python worker."""
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
