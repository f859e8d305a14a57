"""Readers for folders of date-named files: ``<day>.json`` and ``<day>.parquet``.

Single-user loads commonly write this layout. These readers ingest it into the lake zones.
"""

from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import closing, suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.days import Day, as_day, normalize_days
from daybook.functions.object_keys import parse_key_day
from daybook.operators.drift import union_with_schema_drift
from daybook.operators.names import column_named, disambiguate_names
from daybook.sources.folders import Folder
from daybook.threads import run_concurrently


def read_day_files(
    spark: SparkSession,
    location: str,
    days: Iterable[Day] | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """Read ``<location>/<day>.json`` as raw objects for ``days``, or for all days by default.

    Each line becomes one body, so a large file is split across tasks. ``whole_files`` reads each
    file as a single body, which pretty-printed JSON requires. A file that begins with a byte order
    mark is always read whole, because reading it by line would drop the mark.
    """

    def read_text(wholetext: bool, paths: list[str]) -> DataFrame:
        object_key = F.col("_metadata.file_path")
        return spark.read.text(paths, wholetext=wholetext).select(
            object_key.alias("object_key"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.col("value").alias("body"),
            parse_key_day(object_key).alias("load_day"),
        )

    paths_by_mode = defaultdict(list)
    for path in _paths_by_day(spark, location, ".json", days).values():
        paths_by_mode[
            whole_files or _has_byte_order_mark(Folder.at(spark, path))
        ].append(path)
    return reduce(
        DataFrame.union, [read_text(*group) for group in paths_by_mode.items()]
    )


def read_day_parquet(
    spark: SparkSession, location: str, days: Iterable[Day] | None = None
) -> DataFrame:
    """Read the ``<location>/<day>.parquet`` files under a merged schema, adding ``load_day``."""
    paths = _paths_by_day(spark, location, ".parquet", days)
    return union_with_schema_drift(
        [df for _, df in read_day_parquet_by_schema(spark, paths)]
    )


def read_day_parquet_by_schema(
    spark: SparkSession, paths: dict[date, str]
) -> Iterator[tuple[list[date], DataFrame]]:
    """Yield ``(days, df)`` per distinct schema. A source column named ``load_day`` is renamed."""
    day_dfs = run_concurrently(
        spark, [partial(spark.read.parquet, path) for path in paths.values()]
    )
    days_by_schema = defaultdict(list)
    for day_df, day in zip(day_dfs, paths, strict=True):
        days_by_schema[day_df.schema].append(day)
    file_day = F.regexp_extract(
        "_metadata.file_path", r".*/(\d{4}-\d\d-\d\d)\.parquet", 1
    )
    for schema, days in days_by_schema.items():
        df = spark.read.schema(schema).parquet(*[paths[day] for day in days])
        aliases = disambiguate_names(schema.names, reserved=["load_day"])
        source_columns = [
            column_named(column).alias(aliases[column]) for column in schema.names
        ]
        yield days, df.select(*source_columns, file_day.cast("date").alias("load_day"))


def list_days(
    spark: SparkSession, location: str, extension: str
) -> tuple[dict[date, str], list[str]]:
    """Return a folder's ``<day><extension>`` paths by day, and the names that do not match."""
    folder = Folder.at(spark, location)
    paths, unmatched_names = {}, []
    for name in sorted(folder.names()):
        with suppress(ValueError):
            day = as_day(name.removesuffix(extension))
            if name == f"{day}{extension}":
                paths[day] = (folder / name).uri
                continue
        unmatched_names.append(name)
    return paths, unmatched_names


def _has_byte_order_mark(file: Folder) -> bool:
    with closing(file.file_system.open(file.path)) as stream:
        return all(stream.read() == byte for byte in BOM_UTF8)


def _paths_by_day(
    spark: SparkSession, location: str, extension: str, days: Iterable[Day] | None
) -> dict[date, str]:
    paths, _ = list_days(spark, location, extension)
    if days is not None:
        paths = {day: paths[day] for day in normalize_days(days) if day in paths}
    if not paths:
        raise FileNotFoundError(f"No matching <day>{extension} in {location}")
    return paths
