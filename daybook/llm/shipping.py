"""Distribute the library to executors so that Python workers can import it."""

import io
import threading
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from daybook.sources.scratch import new_work_folder

_LIBRARY_ROOT = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to all current and future executors, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` already shipped it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _LIBRARY_ROOT.is_dir():
            return
        zip_file = new_work_folder(spark) / f"{_LIBRARY_ROOT.name}-source.zip"
        with closing(zip_file.file_system.create(zip_file.path)) as stream:
            stream.write(_zip_library_source())
        spark.sparkContext.addPyFile(zip_file.uri)
        _shipped_contexts.add(spark.sparkContext)


def _zip_library_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_LIBRARY_ROOT.rglob("*.py")):
            archive.writestr(
                source.relative_to(_LIBRARY_ROOT.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
