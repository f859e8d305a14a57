"""Folders on any file system that Spark is configured for, such as HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop path that may not exist yet. Handles metadata only; Spark reads and writes data."""

    uri: str
    file_system: JavaObject
    path_class: JavaClass

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(location))
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system.makeQualified(path).toString(), file_system, path_class)

    def __truediv__(self, name: str) -> Folder:
        return replace(self, uri=f"{self.uri.removesuffix('/')}/{name}")

    @property
    def path(self) -> JavaObject:
        return self.path_class(self.uri)

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def names(self) -> Iterator[str]:
        """Yield the names of the folder's direct children, or nothing if it does not exist."""
        path = self.path
        if self.file_system.exists(path):
            for status in self.file_system.listStatus(path):
                yield status.getPath().getName()

    def any_data_file(self) -> str | None:
        """Return the name of any child that Spark would read, or None if there is none."""
        return next(
            (name for name in self.names() if not name.startswith(("_", "."))), None
        )

    def add_marker(self, name: str) -> None:
        """Create the empty marker file ``name`` in this folder."""
        self.file_system.create((self / name).path).close()
