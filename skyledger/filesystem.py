"""File and directory operations on Spark's configured file system: HDFS, an object store or local disk."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if the path does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names. A file returns its own name, and a missing path an empty list."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small metadata file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedDirectory:
    """A new, uniquely named directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
