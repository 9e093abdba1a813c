"""Table readers.

``read_table`` reads one file or folder by its suffix. ``load_table`` reads a named table of a
data folder laid out as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, sep: str = ",", encoding: str = "utf-8") -> DataFrame:
    """Read a Parquet file or folder, or a delimited text file with a header.

    ``.parquet`` (or a folder of Parquet parts) is read as is; ``.csv`` and ``.txt`` are read
    with a header line and inferred types. Any other suffix is an error, so a typo never
    silently reads the wrong format.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet") or (os.path.isdir(path) and not lower.endswith((".csv", ".txt"))):
        return spark.read.parquet(path)
    if lower.endswith((".csv", ".txt")):
        return (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("sep", sep)
            .option("encoding", encoding)
            .csv(path)
        )
    raise ValueError(f"unsupported file type: {path}")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a data folder holding ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
