"""Exact quantiles by linear interpolation, computed for many variables at once.

The quantile at probability q of n sorted values v[0..n-1] is ``v[lo] + (h - lo) * (v[hi] - v[lo])``
with ``h = q * (n - 1)``, ``lo = floor(h)`` and ``hi = ceil(h)``: the definition of pandas,
NumPy's default and SQL ``quantile_cont``.

Input is a long frame ``(group, value)``. Values are first counted per distinct value, a
shuffle with map-side combining. Two exact strategies follow, chosen per group from a
collected size summary:

* **bounded** groups (at most ``max_buffer`` distinct values) use Spark's exact ``percentile``
  with the counts as frequencies; its buffer holds one entry per distinct value;
* **unbounded** groups are cut into buckets of roughly equal numbers of distinct values at
  approximate splitters; bucket totals give every bucket's global rank offset, and only the
  buckets holding a wanted rank are sorted, each in its own task.

Only summaries reach the driver: per group a few numbers, per bucket one row, per wanted rank
one value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_BUFFER = 1_000_000
DEFAULT_SPLITTERS = 512
#: Target number of distinct values per sorted bucket in the unbounded path.
BUCKET_TARGET = 2_000_000
MAX_SPLITTERS = 100_000


def decile_probs(n_bins: int = 10) -> list[float]:
    return [k / n_bins for k in range(n_bins + 1)]


def long_values(df: DataFrame, cols: Sequence[str], group_col: str = "variable", value_col: str = "value") -> DataFrame:
    """Unpivot numeric columns to ``(group, value)`` as doubles, dropping NULL and NaN."""
    structs = [
        F.struct(F.lit(c).alias(group_col), F.col(c).cast("double").alias(value_col)) for c in cols
    ]
    out = df.select(F.explode(F.array(*structs)).alias("_kv")).select(f"_kv.{group_col}", f"_kv.{value_col}")
    return out.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))


def _interpolate(values_at: dict[int, float], n: int, probs: Sequence[float]) -> list[float | None]:
    out: list[float | None] = []
    for q in probs:
        if n == 0:
            out.append(None)
            continue
        h = q * (n - 1)
        lo, hi = math.floor(h), math.ceil(h)
        vlo, vhi = values_at[lo], values_at[hi]
        out.append(vlo + (h - lo) * (vhi - vlo))
    return out


def _ranks_for(n: int, probs: Sequence[float]) -> set[int]:
    ranks: set[int] = set()
    for q in probs:
        h = q * (n - 1)
        ranks.add(math.floor(h))
        ranks.add(math.ceil(h))
    return ranks


def exact_quantiles(
    long_df: DataFrame,
    probs: Sequence[float],
    group_col: str = "variable",
    value_col: str = "value",
    max_buffer: int = DEFAULT_MAX_BUFFER,
    n_splitters: int = DEFAULT_SPLITTERS,
) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles per group of a long ``(group, value)`` frame.

    NULL values must already be removed. Returns ``{group: [quantile per prob]}`` for every
    group with at least one value.
    """
    probs = [float(q) for q in probs]
    spark = long_df.sparkSession
    counts = (
        long_df.groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        stats = counts.groupBy(group_col).agg(
            F.count(F.lit(1)).alias("n_distinct"), F.sum("_cnt").alias("n")
        ).collect()
        sizes = {r[group_col]: (int(r["n_distinct"]), int(r["n"])) for r in stats}
        bounded = [g for g, (d, _) in sizes.items() if d <= max_buffer]
        unbounded = [g for g, (d, _) in sizes.items() if d > max_buffer]
        result: dict[str, list[float | None]] = {}
        if bounded:
            rows = (
                counts.where(F.col(group_col).isin(bounded))
                .groupBy(group_col)
                .agg(F.percentile(F.col(value_col), F.lit(probs), F.col("_cnt")).alias("q"))
                .collect()
            )
            for r in rows:
                result[r[group_col]] = [None if v is None else float(v) for v in r["q"]]
        if unbounded:
            widest = max(sizes[g][0] for g in unbounded)
            splitters = min(MAX_SPLITTERS, max(n_splitters, math.ceil(widest / BUCKET_TARGET)))
            result.update(
                _bucketed_quantiles(spark, counts, sizes, unbounded, probs, group_col, value_col, splitters)
            )
        return result
    finally:
        counts.unpersist()


def _bucketed_quantiles(spark, counts, sizes, groups, probs, group_col, value_col, n_splitters):
    sub = counts.where(F.col(group_col).isin(groups))
    split_probs = [k / n_splitters for k in range(1, n_splitters)]
    spl = sub.groupBy(group_col).agg(
        F.percentile_approx(value_col, split_probs, max(10_000, 10 * n_splitters)).alias("_spl")
    )
    spl = spl.select(group_col, F.array_sort(F.array_distinct("_spl")).alias("_spl"))
    # bucket = number of splitters strictly below the value, by binary search over the sorted array
    bucket = _count_below(F.col("_spl"), F.col(value_col), n_splitters)
    keyed = sub.join(F.broadcast(spl), group_col).withColumn("_bucket", bucket).drop("_spl")
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = keyed.groupBy(group_col, "_bucket").agg(F.sum("_cnt").alias("m")).collect()
        per_group: dict[str, list[tuple[int, int]]] = {}
        for r in totals:
            per_group.setdefault(r[group_col], []).append((int(r["_bucket"]), int(r["m"])))
        wanted = []  # (group, bucket, offset, rank)
        for g, buckets in per_group.items():
            buckets.sort()
            n = sizes[g][1]
            ranks = sorted(_ranks_for(n, probs))
            offset = 0
            for b, m in buckets:
                for rk in ranks:
                    if offset <= rk < offset + m:
                        wanted.append((g, b, offset, rk))
                offset += m
        want_df = spark.createDataFrame(
            wanted, f"{group_col} string, _bucket int, _offset long, _rank long"
        )
        need = want_df.select(group_col, "_bucket", "_offset").distinct()
        w = Window.partitionBy(group_col, "_bucket").orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranked = (
            keyed.join(F.broadcast(need), [group_col, "_bucket"])
            .withColumn("_end", F.col("_offset") + F.sum("_cnt").over(w) - 1)
            .withColumn("_start", F.col("_end") - F.col("_cnt") + 1)
        )
        hits = ranked.join(
            F.broadcast(want_df.select(group_col, "_bucket", "_rank")), [group_col, "_bucket"]
        ).where((F.col("_rank") >= F.col("_start")) & (F.col("_rank") <= F.col("_end")))
        found: dict[str, dict[int, float]] = {}
        for r in hits.select(group_col, "_rank", value_col).collect():
            found.setdefault(r[group_col], {})[int(r["_rank"])] = float(r[value_col])
        return {g: _interpolate(found[g], sizes[g][1], probs) for g in groups}
    finally:
        keyed.unpersist()


def _count_below(arr, x, n: int):
    """Number of elements of a sorted array strictly below ``x``: a binary search run as one
    ``aggregate`` over ``ceil(log2(n + 1))`` halving steps with ``(lo, hi)`` as its state."""
    steps = max(1, math.ceil(math.log2(n + 2)))
    start = F.struct(F.lit(0).alias("lo"), F.size(arr).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        right = (lo < hi) & (F.element_at(arr, mid + 1) < x)
        left = lo < hi
        return F.struct(
            F.when(right, mid + 1).otherwise(lo).alias("lo"),
            F.when(right, hi).when(left, mid).otherwise(hi).alias("hi"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def quantile_edges(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    max_buffer: int = DEFAULT_MAX_BUFFER,
) -> dict[str, list[float | None]]:
    """Exact quantiles of each column of a wide frame (NULL and NaN ignored)."""
    return exact_quantiles(long_values(df, cols), probs, max_buffer=max_buffer)


def dedupe_edges(edges: Sequence[float]) -> list[float]:
    """Drop repeated edges, keeping ascending order."""
    out: list[float] = []
    for e in edges:
        if e is None:
            continue
        if not out or e > out[-1]:
            out.append(float(e))
    return out
