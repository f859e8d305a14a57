"""Datasets partitioned by day, where each partition is overwritten as a whole.

Writes use Spark's dynamic partition overwrite. Files are staged and committed only after every
task has succeeded, so a failed job or a lost executor changes nothing, and a job can read the
partitions it is overwriting. Concurrent writers to a zone are not supported.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DataType

from daybook.days import Day, as_day
from daybook.functions.json_lines import UNLIMITED_STRING_OPTIONS
from daybook.operators.drift import union_with_schema_drift
from daybook.schemas import RAW_OBJECTS_SCHEMA
from daybook.sources.datasets import create_small_df
from daybook.sources.folders import Folder
from daybook.threads import run_concurrently

# By default, Spark writes JSON timestamps with only millisecond precision.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


def rebalance_by_day(df: DataFrame, day_column: str = "load_day") -> DataFrame:
    """Rebalance ``df`` by day, so that each partition is written as a few large files.

    Unlike ``repartition``, a rebalance splits a skewed day across as many tasks as its size needs.
    Rows read from a zone are already clustered by day and do not need this shuffle.
    """
    return df.hint("rebalance", day_column)


class Zone:
    """A dataset with a declared ``schema``, stored under ``<location>/<day_column>=<yyyy-MM-dd>/``.

    Rows with a null day go to the default partition, which is selected by None in a list of days.
    """

    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        day_column: str = "load_day",
    ) -> None:
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.schema = schema
        self.day_column = day_column

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return DataType.fromDDL(self.schema).names

    def days(self) -> list[date]:
        """Return the days that have a partition, in ascending order."""
        partition_specs = [name.partition("=") for name in self.folder.names()]
        values = [
            value for column, _, value in partition_specs if column == self.day_column
        ]
        return sorted(as_day(value) for value in values if value != _NULL_DAY_PARTITION)

    def day_folder(self, day: Day | None) -> Folder:
        return (
            self.folder
            / f"{self.day_column}={_NULL_DAY_PARTITION if day is None else as_day(day)}"
        )

    def read(self, days: Iterable[Day | None] | None = None) -> DataFrame:
        """Read ``days`` (default: all days) without listing the files of other partitions."""
        return self._scan(
            [folder.uri for folder in self._stored_folders(days)], self.schema
        )

    def write_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, leaving all others unchanged."""
        self._writer(df).save(
            self.folder.uri, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_days(self, df: DataFrame, days: Iterable[Day | None]) -> None:
        """Overwrite ``days`` with ``df``, truncating those stored days that have no rows in ``df``."""
        existing_files = self._sample_files(days)
        self.write_days(df)
        for folder, old_file in existing_files:
            if (folder / old_file).exists():
                empty_df = df.drop(self.day_column).limit(0)
                empty_df.write.save(folder.uri, self.file_format, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to their day partitions."""
        self._writer(df).save(self.folder.uri, mode="append")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).options(**self.options)
        return writer.partitionBy(self.day_column)

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.options(basePath=self.folder.uri, **self.options)
        return reader.load(paths, self.file_format, schema)

    def _stored_folders(self, days: Iterable[Day | None] | None) -> list[Folder]:
        """Return the existing partition folders for ``days``, or for all days if None."""
        if days is None:
            return [self.day_folder(day) for day in self.days()]
        requested_uris = {self.day_folder(day).uri for day in days}
        existing_folders = [self.folder / name for name in sorted(self.folder.names())]
        return [folder for folder in existing_folders if folder.uri in requested_uris]

    def _sample_files(
        self, days: Iterable[Day | None] | None
    ) -> list[tuple[Folder, str]]:
        """Pair each folder from ``_stored_folders`` with the name of one of its data files."""
        sample_files = [
            (folder, folder.any_data_file()) for folder in self._stored_folders(days)
        ]
        return [(folder, name) for folder, name in sample_files if name is not None]


class RawZone(Zone):
    """Unparsed bodies, stored as UTF-8 JSON Lines.

    Each line holds one body as a string, along with its source metadata. This preserves malformed
    JSON and line breaks byte for byte, and packs millions of small bodies into a few splittable
    files. With a ``compression`` such as ``gzip``, new files are smaller but not splittable.
    """

    file_format = "json"
    options = {
        "mode": "FAILFAST",
        **MICROSECOND_TIMESTAMP_OPTIONS,
        **UNLIMITED_STRING_OPTIONS,
    }

    def __init__(
        self, spark: SparkSession, location: str, compression: str = "none"
    ) -> None:
        super().__init__(spark, location, RAW_OBJECTS_SCHEMA)
        self.options = {**self.options, "compression": compression}


class ColumnarZone(Zone):
    """A Parquet zone that declares only the day column; each partition has its own schema.

    By default, a field with mixed JSON types is stored as a string, which any Parquet reader supports.
    With ``keep_variants`` it is stored as a variant, which distinguishes ``12`` from ``"12"``.
    """

    def __init__(
        self, spark: SparkSession, location: str, keep_variants: bool = False
    ) -> None:
        super().__init__(spark, location, "load_day date")
        self.keep_variants = keep_variants

    def read(self, days: Iterable[Day | None] | None = None) -> DataFrame:
        """Read ``days`` (default: all days), merging schemas with ``union_with_schema_drift``.

        Partitions with the same schema are read in a single scan.
        """
        paths_by_schema = defaultdict(list)
        for path, schema in self.schemas(days).items():
            paths_by_schema[schema].append(path)
        dfs = [self._scan(paths, schema) for schema, paths in paths_by_schema.items()]
        return union_with_schema_drift(
            dfs or [self._scan([], self.schema)], self.keep_variants
        )

    def schemas(self, days: Iterable[Day | None] | None = None) -> dict[str, str]:
        """Return the DDL schema of each stored partition, keyed by its folder URI.

        Partitions from the same write share a schema and a write ID in their file names, so only one
        Parquet footer is read per write.
        """
        paths_by_write_id = defaultdict(list)
        for folder, file_name in self._sample_files(days):
            write_id_match = _WRITE_ID_PATTERN.match(file_name)
            paths_by_write_id[
                write_id_match[1] if write_id_match else folder.uri
            ].append(folder.uri)
        path_groups = list(paths_by_write_id.values())
        sample_dfs = run_concurrently(
            self.spark, [partial(self.spark.read.parquet, g[0]) for g in path_groups]
        )
        schemas = {}
        for sample_df, paths in zip(sample_dfs, path_groups, strict=True):
            schemas |= dict.fromkeys(
                paths, sample_df.schema.add(self.day_column, "date").toDDL()
            )
        return schemas
