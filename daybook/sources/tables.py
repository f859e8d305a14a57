"""Published tables that are replaced atomically.

Spark's built-in catalog has no atomic replace: ``saveAsTable`` drops the old table before writing
the new one. ``ParquetTable`` therefore writes each version to a new folder and only then points a
view at it. ``FormatTable`` delegates atomic commits to a table format such as Iceberg.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.names import quote_identifier
from daybook.sources.folders import Folder
from daybook.sources.zones import ColumnarZone

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)")
_PUBLISHED_MARKER = "_PUBLISHED"


class PublishError(RuntimeError):
    """Raised when a publish fails. The table keeps its previous version."""


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace; ``name`` is its quoted SQL identifier."""

    spark: SparkSession
    name: str
    folder: Folder

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        location = self.folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION '{location}'"
        )


class Table(ABC):
    """A table that is read by name, with ``spark.table`` or in SQL."""

    def __init__(self, namespace: Namespace, name: str) -> None:
        self.spark = namespace.spark
        self.namespace = namespace
        self.name = f"{namespace.name}.{quote_identifier(name)}"
        self.folder = namespace.folder / name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, by_day: bool = False) -> None:
        """Create the table or replace its data and schema; ``by_day`` partitions it by load day."""
        self.namespace.create()
        try:
            self._publish(df, by_day)
        except Exception as error:
            raise PublishError(
                f"Publishing {self.name} failed; it is unchanged"
            ) from error

    @abstractmethod
    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite ``days`` of a day-partitioned table with ``df``, which must match its schema."""

    @abstractmethod
    def _publish(self, df: DataFrame, by_day: bool) -> None: ...


class ParquetTable(Table):
    """A view over the latest committed ``<location>/v<number>`` folder.

    Concurrent writers are not supported. Older versions are retained for in-flight queries.
    """

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite day partitions of the current version in place. This is not atomic.

        Queries reading those partitions will fail, and a crash can leave a partial update until the
        next refresh. If that is unacceptable, use ``replace`` or a table format.
        """
        current_zone = ColumnarZone(
            self.spark, latest_published_folder(self.folder).uri
        )
        if current_zone.days():
            current_zone.replace_days(df, days)
        else:
            retained_df = self.read().filter(~F.col("load_day").isin(list(days)))
            self.replace(retained_df.unionByName(df), by_day=True)

    def publishes(self) -> list[Folder]:
        """Return all version folders, oldest first, including those of failed publishes."""
        return list(_list_version_folders(self.folder).values())

    def unpartitioned_publishes(self) -> list[Folder]:
        """Return the version folders that contain data files rather than day partitions."""
        sample_files = [(folder, folder.any_data_file()) for folder in self.publishes()]
        return [folder for folder, name in sample_files if name and "=" not in name]

    def rewrite_publish(self, folder: Folder, df: DataFrame) -> None:
        """Overwrite an unpartitioned version with ``df``, which must not read from that version.

        If it is the current version, the view is first switched to a new version containing ``df``.
        """
        if self.is_stored() and folder.uri == latest_published_folder(self.folder).uri:
            self.replace(df)
        df.write.parquet(folder.uri, mode="overwrite")

    def obsolete_publishes(self) -> list[Folder]:
        """Return the versions before the current one, safe to delete once no query reads them."""
        current_uri = latest_published_folder(self.folder).uri
        return list(
            takewhile(lambda folder: folder.uri != current_uri, self.publishes())
        )

    def is_stored(self) -> bool:
        """Return whether a committed version exists in storage, regardless of the catalog."""
        return any((folder / _PUBLISHED_MARKER).exists() for folder in self.publishes())

    def register(self) -> None:
        """Point the view at the latest committed version, creating the view if needed."""
        source = f"parquet.{quote_identifier(latest_published_folder(self.folder).uri)}"
        self.namespace.create()
        # ALTER swaps the definition atomically, whereas CREATE OR REPLACE would drop it first.
        command = "ALTER" if self.exists() else "CREATE"
        self.spark.sql(f"{command} VIEW {self.name} AS SELECT * FROM {source}")

    def _publish(self, df: DataFrame, by_day: bool) -> None:
        folder = (
            self.folder
            / f"v{max(_list_version_folders(self.folder), default=0) + 1:06}"
        )
        df.write.parquet(folder.uri, partitionBy="load_day" if by_day else None)
        if folder.any_data_file() is None:
            # An empty partitioned write produces no files, so write one to preserve the schema.
            df.limit(0).write.parquet(folder.uri, mode="append")
        folder.add_marker(_PUBLISHED_MARKER)
        self.register()


class FormatTable(Table):
    """A catalog table whose table format (``provider``) supports atomic commits natively."""

    def __init__(self, namespace: Namespace, name: str, provider: str) -> None:
        super().__init__(namespace, name)
        self.provider = provider

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        df.writeTo(self.name).overwrite(F.col("load_day").isin(list(days)))

    def _publish(self, df: DataFrame, by_day: bool) -> None:
        writer = df.writeTo(self.name).using(self.provider)
        (
            writer.partitionedBy(F.col("load_day")) if by_day else writer
        ).createOrReplace()


def read_table_at(
    spark: SparkSession, location: str, provider: str | None = None
) -> DataFrame:
    """Read the latest committed version of the table at ``location``, bypassing the catalog."""
    if provider is not None:
        return spark.read.format(provider).load(location)
    return spark.read.parquet(latest_published_folder(Folder.at(spark, location)).uri)


def latest_published_folder(table_folder: Folder) -> Folder:
    """Return the latest committed version folder of a ``ParquetTable``."""
    for folder in reversed(_list_version_folders(table_folder).values()):
        if (folder / _PUBLISHED_MARKER).exists():
            return folder
    raise FileNotFoundError(f"No table has been published at {table_folder.uri}")


def _list_version_folders(table_folder: Folder) -> dict[int, Folder]:
    matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, table_folder.names()))
    versions = sorted((int(match[1]), match[0]) for match in matches)
    return {version: table_folder / name for version, name in versions}
