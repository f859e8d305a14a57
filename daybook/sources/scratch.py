"""Intermediate tables stored in the folder configured by ``spark.checkpoint.dir``.

Writing a table truncates lineage, survives executor loss, and gives Spark the size statistics it
needs to choose a broadcast join. These tables may contain personal data, so they are all stored in
one per-application folder that is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary[SparkContext, dict[str, Folder]] = (
    WeakKeyDictionary()
)
_application_folders_lock = threading.Lock()


def new_work_folder(spark: SparkSession) -> Folder:
    """Return a unique, unused folder on storage shared by all executors."""
    return application_folder(spark) / uuid.uuid4().hex


def application_folder(spark: SparkSession) -> Folder:
    """Return the parent of this application's work folders, which is deleted on JVM shutdown."""
    with _application_folders_lock:
        location = _shared_location(spark)
        folders_by_location = _application_folders.setdefault(spark.sparkContext, {})
        if location not in folders_by_location:
            folder = Folder.at(spark, location) / f"daybook-{uuid.uuid4().hex}"
            folder.file_system.mkdirs(folder.path)
            folder.file_system.deleteOnExit(folder.path)
            folders_by_location[location] = folder
        return folders_by_location[location]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so reuse does not recompute them.

    The result is lazy, so the files stay in the shared folder until the application exits.
    """
    return ScratchTable().save(rows)


class ScratchTable:
    """Stores one intermediate table at a time, deleted on exit when used as a context manager."""

    def __init__(self) -> None:
        self._own_folder: Folder | None = None

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove_own_folder()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, then delete the previously saved table, which they may be derived from."""
        spark = rows.sparkSession
        folder = new_work_folder(spark)
        rows.write.parquet(folder.uri)
        self._remove_own_folder()
        self._own_folder = folder
        return spark.read.schema(rows.schema).parquet(folder.uri)

    def _remove_own_folder(self) -> None:
        if self._own_folder is not None:
            self._own_folder.file_system.delete(self._own_folder.path, True)
            self._own_folder = None


def _shared_location(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    location = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if location:
        return location
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return spark_context.getCheckpointDir()
