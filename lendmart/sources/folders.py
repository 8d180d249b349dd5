"""File system operations that Spark's readers and writers do not expose, for any Hadoop-compatible URL."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property, lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs."


@lru_cache(maxsize=32)
def java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def read_footer_columns(df: DataFrame) -> list[str] | None:
    """Return the column names from the footer of one Parquet input file, or ``None`` if ``df`` has no files.

    Schema inference reads the same footer, but launches a Spark job to do so.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return None
    path = java_class(spark, _HADOOP_FS_PACKAGE + "Path")(
        java_class(spark, "java.net.URI")(input_files[0])
    )
    converter = java_class(
        spark, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    reader = java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), path, converter.SKIP_ROW_GROUPS
    )
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


class Folder:
    """A directory at ``path`` on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory's entries, optionally filtered by a glob pattern."""
        if not self.exists():
            return []
        entries = self._system.listStatus(
            self._location,
            java_class(self._spark, _HADOOP_FS_PACKAGE + "GlobFilter")(pattern),
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._location).getLength()

    def copy_to(self, target: Folder) -> None:
        """Copy a small directory on the driver, which is faster than launching a Spark job."""
        copy = java_class(self._spark, _HADOOP_FS_PACKAGE + "FileUtil").copy
        copy(
            self._system,
            self._location,
            self._system,
            target._location,
            False,
            self._system.getConf(),
        )

    def mark(self, name: str, text: str = "") -> None:
        """Write a marker file called ``name`` to the directory."""
        with closing(self._system.create((self / name)._location)) as file:
            file.write(text.encode())

    def read_mark(self, name: str) -> str:
        """Read a marker file written by :meth:`mark`, or return an empty string if it does not exist."""
        if not (self / name).exists():
            return ""
        with closing(self._system.open((self / name)._location)) as file:
            return file.readAllBytes().decode()

    @contextmanager
    def working_folder(self) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted on success and kept if the block raises."""
        temp_dir = self / uuid.uuid4().hex
        self._system.mkdirs(temp_dir._location)
        yield temp_dir
        self._system.delete(temp_dir._location, True)

    @cached_property
    def _location(self) -> JavaObject:
        return java_class(self._spark, _HADOOP_FS_PACKAGE + "Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())
