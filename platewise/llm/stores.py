"""Files that Python tasks write and read in the shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from platewise.session import file_system


def shared_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with the file system that Spark finds it on, for tasks that open it without Spark.

    A path without a scheme is on the cluster's default file system, which
    need not be the machine's own.
    """
    path, files = file_system(spark, folder)
    return files.makeQualified(path).toString()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI such as file:, hdfs: or s3:, or as a local path."""
    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))
    return fs.LocalFileSystem(), uri
