"""Intermediate tables in the shared checkpoint folder, which every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from credere.session import checkpoint_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    This cuts the lineage: a lost executor costs a reread of its files, not the whole job again."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
