"""Default rules from bins: each bin alone, and sets of bins found level by level."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credere.operators.binning import Bins


def bin_condition(bins: Bins, index: int) -> str:
    """A Spark SQL predicate for the rows in a bin: above its lower edge, or from it on for the first bin, up to its upper edge."""
    low, high = bins.bounds(index)
    return f"{bins.variable} {'>=' if index == 1 else '>'} {float(low)!r}D AND {bins.variable} <= {float(high)!r}D"


def _items(df: DataFrame, bins: Mapping[str, Bins], target: str) -> DataFrame:
    """``items`` (``'variable:bin'`` of each variable with a value, sorted), ``total`` and ``bad`` of rows with the same bins."""
    named = [F.concat(F.lit(f"{v}:"), b.index(F.col(v)).cast("string")) for v, b in sorted(bins.items())]
    rows = df.select(F.array_compact(F.array(*named)).alias("items"), (F.col(target) == 1).alias("bad"))
    return rows.groupBy("items").agg(F.count("*").alias("total"), F.count_if("bad").alias("bad"))


def single_bins(df: DataFrame, bins: Mapping[str, Bins], target: str) -> DataFrame:
    """``items``, ``total`` and ``bad`` of each bin alone."""
    rows = _items(df, bins, target).select(F.explode("items").alias("item"), "total", "bad")
    return rows.groupBy(F.array("item").alias("items")).agg(F.sum("total").alias("total"), F.sum("bad").alias("bad"))


def frequent_sets(df: DataFrame, bins: Mapping[str, Bins], target: str, min_bad: float) -> DataFrame:
    """``items``, ``total`` and ``bad`` of every set of bins, one per variable at most, that holds ``min_bad`` bad rows.

    Sets grow by one bin of a later variable at a time. A set's bad rows never grow with it, so only sets
    that still hold enough are extended."""
    grown = _items(df, bins, target).select(F.array().cast("array<string>").alias("set"), F.col("items").alias("rest"), "total", "bad")
    levels = []
    for _ in bins:
        at = F.posexplode("rest").alias("at", "item")
        grown = grown.select("set", "rest", "total", "bad", at)
        rest = F.expr("slice(rest, at + 2, size(rest))")
        grown = grown.select(F.array_append("set", F.col("item")).alias("set"), rest.alias("rest"), "total", "bad")
        counts = grown.groupBy("set").agg(F.sum("total").alias("total"), F.sum("bad").alias("bad")).where(F.col("bad") >= min_bad)
        levels.append(counts.select(F.col("set").alias("items"), "total", "bad"))
        grown = grown.where(F.size("rest") > 0).join(counts.select("set"), "set", "left_semi")
    return reduce(DataFrame.union, levels)


def ranked_rules(found: DataFrame, method: str, bins: Mapping[str, Bins], rows: int, bad_rows: int, support: str, keep: int = 50, min_bad_rate: float = 0.1) -> DataFrame:
    """The ``keep`` rules of ``found`` with the highest lift, as predicates; ``support`` names the count that it is a share of.

    The number of sets is bounded by the bins and the least support, not by the rows, so one task ranks them."""
    conditions = {f"{v}:{k}": bin_condition(b, k) for v, b in bins.items() for k in range(1, b.n_bins + 1)}
    lookup = F.create_map(*[F.lit(x) for pair in conditions.items() for x in pair])
    rate = F.col("bad") / F.col("total")
    rules = found.where(rate >= min_bad_rate).withColumns({"bad_rate": rate, "lift": rate / F.lit(bad_rows / rows), "items": F.array_sort("items")})
    rules = rules.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("lift"), "items"))).where(F.col("rank") <= keep)
    condition = F.array_join(F.transform("items", lambda item: lookup[item]), " AND ")
    return rules.select(
        F.lit(method).alias("method"), "rank", "items", condition.alias("condition"), "total", "bad", "bad_rate", (F.col(support) / rows).alias("support"), "lift"
    )
