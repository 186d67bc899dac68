"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", str(path))


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, join(escape_glob(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path.

    The catalog would otherwise resolve a relative path against its warehouse directory.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a staging file and renaming it."""
    parent_dir, _, _ = path.rpartition("/")
    staging_path = join(parent_dir, f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _rename(spark, staging_path, path)


def publish_partitions(spark: SparkSession, draft: str, table: str) -> None:
    """Move the data files staged in ``draft`` into the matching partitions of ``table``."""
    for path in find(spark, draft, "*=*/*.parquet"):
        _, partition_dir, file_name = path.rsplit("/", 2)
        make_folder(spark, join(table, partition_dir))
        _rename(spark, path, join(table, partition_dir, file_name))


class ManagedFolder:
    """A uniquely named directory. These are the only directories that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._spark = spark

    def publish_as(self, path: str) -> None:
        """Rename the directory to its final ``path``, which must not exist."""
        _rename(self._spark, self.path, path)

    def publish_file(self, draft: str, path: str) -> None:
        """Overwrite ``path`` with ``draft``, a file staged in this directory, in one rename."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        sc = self._spark.sparkContext
        source, target = (
            hadoop_fs.Path(qualify_path(self._spark, p)) for p in (draft, path)
        )
        options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        conf = self._spark._jsc.hadoopConfiguration()
        hadoop_fs.FileContext.getFileContext(target.toUri(), conf).rename(
            source, target, options
        )

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits. It must already exist."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def _rename(spark: SparkSession, draft: str, path: str) -> None:
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(_get_fs_and_path(spark, draft)[1], target):
        raise OSError(f"could not publish {path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
