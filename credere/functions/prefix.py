"""Running totals per group that do not funnel a whole group through one task.

A window ``partitionBy(group).orderBy(x)`` runs each group in a single task. Here the ordering
key is cut at approximate splitters into buckets, each bucket is summed in its own window, and
the totals of earlier buckets (a table of buckets, not rows) are joined back as offsets. The
result equals the plain window; only the work placement differs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups of up to this many rows are summed by one task each.
ROWS_PER_TASK = 1_000_000
#: Splitters that are broadcast at most, over all groups.
MAX_SPLITTERS = 4_000_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    n_buckets: int | None = 64,
    prefix: str = "cum_",
    tie_cols: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Adds ``cum_<c>`` = sum of ``c`` over rows of the group whose ``order_col`` is at most the
    current row's. ``order_col`` is numeric. Rows tied on it are ordered by ``tie_cols``, each
    row getting its own running total (a row-number when summing ones).

    Every group is cut into ``n_buckets``. With None, rows are counted first and only groups of
    more than ``rows_per_task`` rows are cut, by their size; this suits tables of many groups."""
    groups = list(group_cols)
    if not groups:
        out = running_totals(df.withColumn("_g", F.lit(0)), ["_g"], order_col, sum_cols, n_buckets, prefix, tie_cols, rows_per_task)
        return out.drop("_g")
    if n_buckets is None:
        sizes = df.groupBy(*groups).agg(F.count("*").alias("_n")).where(F.col("_n") > rows_per_task)
        number, most = sizes.agg(F.count("*"), F.max("_n")).first()
        if not number:
            return running_totals(df, groups, order_col, sum_cols, 1, prefix, tie_cols)
        large = F.broadcast(sizes.select(*groups))
        buckets = max(2, min(2 * most // rows_per_task, MAX_SPLITTERS // number))
        small = running_totals(df.join(large, groups, "left_anti"), groups, order_col, sum_cols, 1, prefix, tie_cols)
        cut = running_totals(df.join(large, groups, "left_semi"), groups, order_col, sum_cols, buckets, prefix, tie_cols)
        return small.unionByName(cut)
    if n_buckets <= 1:
        w = Window.partitionBy(*groups).orderBy(order_col, *tie_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({f"{prefix}{c}": F.sum(c).over(w) for c in sum_cols})
    probs = [k / n_buckets for k in range(1, n_buckets)]
    spl = df.groupBy(*groups).agg(F.percentile_approx(order_col, probs, 10 * n_buckets).alias("_spl"))
    keyed = df.join(F.broadcast(spl), groups, "left")
    keyed = keyed.withColumn(
        "_bucket", F.size(F.filter(F.col("_spl"), lambda s: s < F.col(order_col)))
    ).drop("_spl")
    totals = keyed.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    w = Window.partitionBy(*groups, "_bucket").orderBy(order_col, *tie_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = keyed.join(offsets, [*groups, "_bucket"])
    out = out.withColumns({f"{prefix}{c}": F.col(f"_o_{c}") + F.sum(c).over(w) for c in sum_cols})
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence,
    k: int,
    shard_col: str,
    n_shards: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), with their rank.

    Rows are first ranked within hash shards of ``shard_col``, keeping each shard's top ``k``;
    the group's top ``k`` is always among those candidates, so the second ranking sees at most
    ``k * n_shards`` rows per group however large the group is."""
    groups = list(group_cols)
    shard = F.pmod(F.hash(F.col(shard_col)), F.lit(n_shards))
    first = Window.partitionBy(*groups, shard).orderBy(*order)
    cands = df.withColumn("_shard", shard).withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    second = Window.partitionBy(*groups).orderBy(*order)
    out = cands.drop("_shard", "_r").withColumn(rank_name, F.row_number().over(second))
    return out.where(F.col(rank_name) <= k)
