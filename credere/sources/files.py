"""Writing marts and export files.

Marts are Parquet folders (optionally partitioned) with a small JSON manifest beside the data
in ``_manifest`` (names starting with ``_`` are ignored by Parquet readers). Exports select and
rename columns, format dates, and write CSV, JSON lines or Parquet.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_manifest(spark: SparkSession, path: str, manifest: Mapping) -> None:
    payload = json.dumps(manifest, sort_keys=True, default=str)
    spark.createDataFrame([(payload,)], "manifest string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "_manifest")
    )


def read_manifest(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(os.path.join(path, "_manifest")).collect()[0][0])


def write_mart(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> dict:
    """Write a mart as Parquet and a manifest of row count, columns and types."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    written = spark.read.parquet(path)
    manifest = {
        "path": path,
        "rows": written.count(),
        "columns": [f.name for f in df.schema.fields],
        "types": {f.name: f.dataType.simpleString() for f in df.schema.fields},
        "partition_by": list(partition_by),
        "schema": df.schema.json(),
    }
    write_manifest(spark, path, manifest)
    return manifest


def export_file(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    fmt: str = "csv",
    date_format: str = "yyyy-MM-dd",
    sep: str = ",",
) -> str:
    """Select, rename and write ``csv`` (header, UTF-8, NULL as an empty field), ``json`` (one
    record per line) or ``parquet``. Dates and timestamps are formatted with ``date_format``."""
    out = df.select(*(columns or df.columns))
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if fmt in ("csv", "json"):
        fixes = {
            f.name: F.date_format(F.col(f.name), date_format)
            for f in out.schema.fields
            if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
        }
        out = out.withColumns(fixes)
    if fmt == "csv":
        out.write.mode("overwrite").option("header", True).option("sep", sep).option("encoding", "UTF-8").option(
            "nullValue", ""
        ).option("emptyValue", '""').csv(path)
    elif fmt == "json":
        out.write.mode("overwrite").json(path)
    elif fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
    return path


def read_export_as_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV export back with every field as text."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
