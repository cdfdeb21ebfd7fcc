"""File system utilities for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

MAX_BYTES_PER_BATCH = 64 << 30

_WRITER_ARTIFACTS = ("_SUCCESS", "_temporary", "_spark_metadata", ".crc")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths under a folder that Spark ignores because their names start with '_' or '.'.

    Writer artifacts (success markers, checksums, temporary and metadata folders) are excluded.
    """
    fs, _ = get_fs_and_path(spark, folder)
    root, statuses = qualify_path(spark, folder), []
    pattern = escape_glob(root)
    while fs.globStatus(get_fs_and_path(spark, f"{pattern}/*")[1]):
        statuses += fs.globStatus(get_fs_and_path(spark, f"{pattern}/[_.]*")[1])
        pattern += "/[!_.]*"
    paths = (
        status.getPath().toString().removeprefix(f"{root}/") for status in statuses
    )
    return sorted(path for path in paths if not path.endswith(_WRITER_ARTIFACTS))


def escape_glob(path: str) -> str:
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def build_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their age.

    By default Spark silently skips files more than a week older than the newest one, which could
    drop late-arriving files.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes_per_batch,
        maxFileAge="36500d",
    )


class MetadataLog:
    """An append-only log of small, immutable text files, each written atomically.

    Versions are consecutive from 1. The latest is found by exponential search over file names,
    starting from the last known version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._length = 0
        self._last_read = 0, ""

    def __len__(self) -> int:
        def is_missing(version: int) -> bool:
            return not self._file_system.exists(self._path(version))

        latest, step = self._length, 1
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect_left(range(latest + 1, latest + step), True, key=is_missing)
        self._length = latest
        return latest

    def read(self, version: int) -> str:
        cached_version, text = self._last_read
        if version != cached_version:
            stream = self._file_system.open(self._path(version))
            try:
                text = bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
            self._last_read = version, text
        return text

    def add(self, version: int, text: str) -> None:
        """Append the next entry. Fails if a concurrent writer has already written this version."""
        temp_path = self._path(f"draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if len(self) != version - 1 or not self._file_system.rename(
            temp_path, self._path(version)
        ):
            raise OSError(
                f"Could not add note {version} to {self.folder}; is another job writing?"
            )
        self._last_read = version, text

    def _path(self, name: int | str) -> JavaObject:
        return self._located[1].suffix(f"/{name}")

    @property
    def _file_system(self) -> JavaObject:
        return self._located[0]

    @cached_property
    def _located(self) -> tuple[JavaObject, JavaObject]:
        return get_fs_and_path(self.spark, self.folder)
