"""File system helpers for jobs, for any Hadoop-compatible file system that Spark can access."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri_to_path(uri: Column) -> Column:
    """Strip the scheme and host from a file URI and percent-decode the path."""
    path = regexp_replace(uri, "^[^/]*:(//[^/]*)?", "")
    return url_decode(replace(path, lit("+"), lit("%2B")))


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, in the same format as :func:`uri_to_path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now rather than when the application exits."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
