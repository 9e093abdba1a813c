"""Rank correlation of column pairs: Spearman's coefficient and Kendall's tau-b.

Rows are counted per pair of columns and pair of values, and values get their ranks from running counts,
so no row meets every other row. For Kendall's coefficient, both columns' ranks are cut into ranges. Pairs
of rows that the columns order differently lie in one range of the first column, or in one range of the second,
where they are counted by sorting, or else in different ranges of both, which a grid of counts settles.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.expressions import nan_to_null
from credere.functions.prefix import running_totals
from credere.session import work_dir

#: Ranks in one range; a task sorts about so many rows.
RANGE_ROWS = 500_000
_COUNTED = "pair int, discordant string"


def discordant(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> int:
    """Weighted number of pairs with a smaller ``x`` and a greater ``y``.

    In order of ``x``, pairs are told apart by the highest bit in which their ranks of ``y`` differ: of the rows
    that share the bits above it, each with the bit clear counts those before it that have it set."""
    order = np.lexsort((y, x))
    rank = np.unique(y[order], return_inverse=True)[1]
    weight, total = weight[order], 0
    for bit in reversed(range(int(rank.max(initial=0)).bit_length())):
        high = (rank >> bit) & 1
        shared = rank >> (bit + 1)
        before = np.cumsum(weight * high)
        first = np.flatnonzero(np.append(True, shared[1:] != shared[:-1]))
        start = np.append(0, before)[first]
        total += int((weight * (1 - high) * (before - np.repeat(start, np.diff(np.append(first, len(rank)))))).sum())
        order = np.argsort(rank >> bit, kind="stable")
        rank, weight = rank[order], weight[order]
    return total


def _found(table: pa.Table, number: int) -> pa.Table:
    return pa.table({"pair": pa.array([table["pair"][0].as_py()], pa.int32()), "discordant": [str(number)]})


def _in_range(table: pa.Table) -> pa.Table:
    return _found(table, discordant(*(table[c].to_numpy() for c in ("first", "second", "n"))))


def _between_ranges(table: pa.Table) -> pa.Table:
    """Pairs of rows in different ranges of both columns, from the counts of all combinations of ranges."""
    x, y, n = (table[c].to_numpy() for c in ("x_range", "y_range", "n"))
    order = np.argsort(x, kind="stable")
    seen, total = np.zeros(int(y.max()) + 2, np.int64), 0
    for rows in np.split(order, np.flatnonzero(np.diff(x[order])) + 1):
        # Rows seen so far have a smaller x; those in higher ranges of y are discordant.
        higher = seen[::-1].cumsum()[::-1][y[rows] + 1]
        total += sum(a * b for a, b in zip(n[rows].tolist(), higher.tolist(), strict=True))
        np.add.at(seen, y[rows], n[rows])
    return _found(table, total)


def _discordant_pairs(ranked: DataFrame, range_rows: int) -> DataFrame:
    """``pair`` and ``discordant``. A value with at least two ranges of rows has its range for itself, and no pairs in it."""
    cut = ranked.withColumns({f"{c}_range": F.floor(F.col(f"{c}_rank") / (2 * range_rows)) for c in "xy"})

    def within(side: str, first: Column) -> DataFrame:
        rows = cut.where(F.col(f"{side}_n") < 2 * range_rows).select("pair", f"{side}_range", first.alias("first"), F.col("y_rank").alias("second"), "n")
        return rows.groupBy("pair", f"{side}_range").applyInArrow(_in_range, _COUNTED)

    grid = cut.groupBy("pair", "x_range", "y_range").agg(F.sum("n").alias("n")).groupBy("pair").applyInArrow(_between_ranges, _COUNTED)
    parts = within("x", F.col("x_rank")).union(within("y", F.col("x_range"))).union(grid)
    return parts.groupBy("pair").agg(F.sum(F.col("discordant").cast("decimal(38,0)")).cast("double").alias("discordant"))


def rank_correlations(df: DataFrame, columns: Sequence[str], threshold: float = 0.8, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``method`` (spearman, kendall), ``col_a``, ``col_b``, ``n``, ``r`` and ``high`` for each pair of ``columns``.

    Only rows where both columns have a value count, and ranks are those among them; equal values share their
    average rank. ``r`` is NULL for fewer than two rows or a constant column; ``high`` marks an absolute value of
    at least ``threshold``."""
    spark = df.sparkSession
    work = work_dir(spark, "rank_correlations")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    names = list(enumerate(combinations(sorted(columns), 2)))
    value = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    both = F.array(*[F.struct(F.lit(k).alias("pair"), value[a].alias("x"), value[b].alias("y")) for k, (a, b) in names])
    rows = df.select(F.inline(both)).where("x IS NOT NULL AND y IS NOT NULL")
    counts = stored(rows.groupBy("pair", "x", "y").agg(F.count("*").alias("n")), "counts")

    sides = F.array(*[F.struct(F.lit(c).alias("side"), F.col(c).alias("value")) for c in "xy"])
    values = counts.select("pair", "n", F.inline(sides)).groupBy("pair", "side", "value").agg(F.sum("n").alias("n"))
    # Twice the average rank, so that it is a whole number.
    ranks = running_totals(stored(values, "values"), ["pair", "side"], "value", ["n"], n_buckets=None)
    ranks = stored(ranks.select("pair", "side", "value", "n", (2 * F.col("cum_n") - F.col("n") + 1).alias("rank")), "ranks")
    for c in "xy":
        side = ranks.where(F.col("side") == c).select("pair", F.col("value").alias(c), F.col("rank").alias(f"{c}_rank"), F.col("n").alias(f"{c}_n"))
        counts = counts.join(side, ["pair", c])
    ranked = stored(counts.select("pair", "n", "x_rank", "y_rank", "x_n", "y_n"), "ranked")

    sizes = ranked.groupBy("pair").agg(F.sum("n").alias("rows"))
    x, y = (F.col(f"{c}_rank") - (F.col("rows") + 1).cast("double") for c in "xy")
    tied = lambda c: F.sum(F.col("n") * (F.col(c) - 1).cast("double")) / 2
    sums = ranked.join(F.broadcast(sizes), "pair").groupBy("pair").agg(
        F.max("rows").alias("rows"), F.sum(F.col("n") * x * y).alias("xy"), F.sum(F.col("n") * x * x).alias("xx"), F.sum(F.col("n") * y * y).alias("yy"),
        tied("x_n").alias("tied_x"), tied("y_n").alias("tied_y"), tied("n").alias("tied_both"),
    )
    pairs = F.col("rows").cast("double") * (F.col("rows") - 1) / 2
    free_x, free_y = pairs - F.col("tied_x"), pairs - F.col("tied_y")
    spearman = F.try_divide("xy", F.sqrt(F.col("xx")) * F.sqrt(F.col("yy")))
    kendall = F.try_divide(free_x - F.col("tied_y") + F.col("tied_both") - 2 * F.col("discordant"), F.sqrt(free_x) * F.sqrt(free_y))
    methods = F.array(*[F.struct(F.lit(m).alias("method"), r.alias("r")) for m, r in (("spearman", spearman), ("kendall", kendall))])
    found = sums.join(_discordant_pairs(ranked, range_rows), "pair")
    found = spark.createDataFrame([(k, *ab) for k, ab in names], "pair int, col_a string, col_b string").join(found, "pair", "left")
    out = found.select("col_a", "col_b", F.coalesce("rows", F.lit(0)).alias("n"), F.inline(methods))
    return out.select("method", "col_a", "col_b", "n", "r", F.coalesce(F.abs("r") >= threshold, F.lit(False)).alias("high"))
