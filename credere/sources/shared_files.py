"""Small text files in the shared folder, through the file system that Spark itself uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open_path(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a file; None if there is no such file."""
    system, path = _open_path(spark, path)
    if not system.exists(path):
        return None
    stream = system.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears only once it is complete; FileExistsError if the path is taken."""
    system, final = _open_path(spark, path)
    _, draft = _open_path(spark, f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    stream = system.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if system.exists(final) or not system.rename(draft, final):
        system.delete(draft, False)
        raise FileExistsError(path)


def file_names(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """Sorted names of the folder's files with that ending; none if there is no such folder."""
    system, path = _open_path(spark, folder)
    if not system.exists(path):
        return []
    names = [status.getPath().getName() for status in system.listStatus(path)]
    return sorted(n for n in names if n.endswith(ending))
