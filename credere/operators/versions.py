"""Resolving repeated and restated records to one current record per key.

Raw feeds repeat rows exactly and re-send corrected records under the same key with a later
load time. The current record is the one with the greatest ordering columns; exact repeats
collapse. Resolution is one hash aggregation on the key: the maximum of a struct that leads
with the ordering columns. Partial aggregation collapses repeats before the shuffle, so even a
key holding a large share of all rows reaches the reducer as a handful of candidates, and the
comparison covers every column, so the result does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    count_rows: str | None = None,
    count_versions: str | None = None,
    version_col: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (then greatest other values).

    Optional extra columns: ``count_rows`` = input rows with the key, ``count_versions`` =
    distinct values of ``version_col`` (default: the first ordering column) among them.
    """
    keys = list(key_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    ordered = [*order_cols, *rest]
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ordered)])
    aggs = [F.max(packed).alias("_best")]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    if count_versions:
        aggs.append(F.count_distinct(version_col or order_cols[0]).alias(count_versions))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best._{i}").alias(c) for i, c in enumerate(ordered)]
    extra = [c for c in (count_rows, count_versions) if c]
    return out.select(*cols, *extra).select(*df.columns, *extra)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats counted once."""
    return df.dropDuplicates()
