"""Deciding records as they arrive.

The decision policy (score, tiers, overrides) is a row-wise projection, so a stream needs no
state: every micro-batch is decided independently and appended to a Parquet table. The file
sink and the checkpoint together make the output exactly-once: a stopped stream restarts from
its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def decide_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    decide: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Decide every record of a Parquet source (a file or a folder of parts) as a stream (only files matching
    ``file_pattern`` if given), appending to ``out_path``; runs until the available input is
    processed. Returns the output table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    # A stream takes a single file only by a pattern, so the last letter is written as one.
    source_path = source_path.rstrip("/")
    stream = reader.parquet(f"{source_path[:-1]}[{source_path[-1]}]")
    query = (
        decide(stream)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path)
