"""File system operations not provided by Spark's readers and writers, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches Spark writer output: part files, markers, their checksums, and temporary and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-.*|_SUCCESS(\.crc)?|_temporary)|\w+=.*")


class Folder:
    """A directory on HDFS, an object store or local disk. The file system is resolved from the path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._path)
            if self._file_system.exists(self._path)
            else []
        )
        if not entries:
            return []
        # Py4J calls are slow, so fetch all paths as a single string: "{parent/a,parent/b}".
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = paths[0].getParent().toString().rstrip("/")
        return f",{listing[1:-1]}".split(f",{parent}/")[1:]

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def add_marker(self, name: str, text: str) -> None:
        """Atomically write a small marker file to the directory. Raises `FileExistsError` if it already exists."""
        target_path, temp_path = (
            self._path_class(self._path, file_name)
            for file_name in (name, f"_{uuid.uuid4().hex}")
        )
        stream = self._file_system.create(temp_path, False)
        stream.writeBytes(text)
        stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{target_path.toString()} exists already")

    def read_marker(self, name: str) -> str:
        """Return the contents of a marker file written by `add_marker`."""
        stream = self._file_system.open(self._path_class(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory recursively when the application exits."""
        self._file_system.deleteOnExit(self._path)


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises `FileExistsError` if ``path`` contains anything but Spark output."""
    validate_overwrite_target(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def validate_overwrite_target(
    spark: SparkSession, path: str, table_names: Sequence[str] = ()
) -> None:
    """Raise `FileExistsError` if ``path`` contains anything but Spark output.

    If ``table_names`` is given, only subdirectories with those names are allowed, and each is validated in turn.
    """
    for name in Folder(spark, path).names():
        if name in table_names:
            validate_overwrite_target(spark, f"{path}/{name}")
        elif table_names or not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds more than earlier output, such as {name}"
            )
