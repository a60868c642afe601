"""File and directory helpers built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def child(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def new_hidden_path(folder: str, label: str) -> str:
    """Return a unique path under ``folder`` with an underscore prefix, which readers of ``folder`` ignore."""
    return child(folder, f"_{label}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a fully committed Spark write."""
    return exists(spark, child(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the names directly under ``folder`` that start with ``prefix``. Return ``[]`` if it is not a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return [
        status.getPath().getName()
        for status in fs.globStatus(hadoop_path.suffix(f"/{prefix}*"))
    ]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the ``<column>=<value>`` partitions directly under ``folder``."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_names(spark, folder, f"{column}=")
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, source = _get_filesystem_and_path(spark, path)
    target = _to_hadoop_path(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def replace_folder(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as Parquet to a sibling directory, then rename it to ``folder``. Old data is kept as a backup."""
    spark = rows.sparkSession
    parent = folder.rpartition("/")[0]
    temp_path = new_hidden_path(parent, "draft")
    rows.write.parquet(temp_path)
    if exists(spark, folder):
        rename(spark, folder, new_hidden_path(parent, "replaced"))
    rename(spark, temp_path, folder)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name, then rename it, so ``path`` never holds a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a glob if it is a single file, since file streams accept only directories and globs."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return re.sub(r"[^/]+$", r"{\g<0>}", path) if fs.isFile(hadoop_path) else path


class ManagedFolders:
    """Tracks the directories created by this run and allows only those to be deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, folder: str) -> str:
        """Register ``folder`` as owned by this run before writing it. Existing directories are not registered."""
        if not exists(self._spark, folder):
            self._created.add(folder)
        return folder

    def remove_all_but(self, *kept: str) -> None:
        self.remove(*(self._created - set(kept)))

    def remove(self, *folders: str) -> None:
        """Delete ``folders``, skipping any that this run did not create."""
        for folder in self._created & set(folders):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._created.remove(folder)


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
