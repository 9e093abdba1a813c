"""Binning and weight of evidence (WOE).

Fitting collects a small summary (edges per variable, counts per bin) and applying it is a
literal expression per column, so scoring never shuffles. Counting all variables' bins is one
pass: each row is unpivoted to ``(variable, bin)`` pairs and grouped once, with map-side
combining; the grouped table has one row per bin.

Bins are right-closed ``(lo, hi]`` with the first bin also holding the minimum, so a value's
bin is ``1 + (number of inner edges strictly below it)``. Applied to new data the outer bins
are open: anything below the lowest edge lands in bin 1, anything above the highest in the
last bin.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credere.functions.expressions import bin_index
from credere.functions.quantiles import decile_probs, dedupe_edges, exact_quantiles, long_values


@dataclass(frozen=True)
class Bins:
    """Frozen edges of one variable. ``len(edges) - 1`` bins, or one bin if all edges coincide."""

    variable: str
    edges: tuple[float, ...]

    @property
    def n_bins(self) -> int:
        return max(len(self.edges) - 1, 1)

    @property
    def inner(self) -> tuple[float, ...]:
        return self.edges[1:-1]

    def bounds(self, i: int) -> tuple[float, float]:
        if len(self.edges) == 1:
            return self.edges[0], self.edges[0]
        return self.edges[i - 1], self.edges[i]

    def index(self, c: str | Column | None = None) -> Column:
        return bin_index(c if c is not None else self.variable, self.inner)


def fit_quantile_bins(df: DataFrame, cols: Sequence[str], n_bins: int = 10, probs: Sequence[float] | None = None) -> dict[str, Bins]:
    """Quantile edges per column (linear interpolation, duplicates dropped)."""
    probs = list(probs) if probs is not None else decile_probs(n_bins)
    q = exact_quantiles(long_values(df, cols), probs)
    return {c: Bins(c, tuple(dedupe_edges(q[c]))) for c in cols if c in q}


def fit_width_bins(df: DataFrame, cols: Sequence[str], n_bins: int = 10) -> dict[str, Bins]:
    """Equal-width edges between each column's minimum and maximum."""
    aggs = []
    for c in cols:
        x = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in cols:
        a, b = row[f"{c}__min"], row[f"{c}__max"]
        if a is None:
            continue
        if a == b:
            out[c] = Bins(c, (float(a),))
        else:
            edges = [a + k * (b - a) / n_bins for k in range(n_bins + 1)]
            edges[-1] = float(b)
            out[c] = Bins(c, tuple(float(e) for e in edges))
    return out


def _bin_pairs(bins: Mapping[str, Bins], extra: Sequence[str] = ()) -> Column:
    """Array of ``(variable, bin, value)`` structs for the non-NULL binned values of a row."""
    items = [
        F.struct(
            F.lit(v).alias("variable"),
            b.index(F.col(v)).alias("bin"),
            F.col(v).cast("double").alias("value"),
        )
        for v, b in bins.items()
    ]
    return F.filter(F.array(*items), lambda s: s["bin"].isNotNull())


def bin_table(bins: Mapping[str, Bins], spark) -> DataFrame:
    """All bins as rows ``(variable, bin, lo, hi)``."""
    rows = [(v, i, *b.bounds(i)) for v, b in bins.items() for i in range(1, b.n_bins + 1)]
    return spark.createDataFrame(rows, "variable string, bin int, lo double, hi double")


def bin_counts(df: DataFrame, bins: Mapping[str, Bins], target: str | None = None, with_range: bool = False) -> DataFrame:
    """Rows per ``(variable, bin)``; with a target also ``bad`` (= 1) and ``good`` (= 0) counts."""
    cols = [F.explode(_bin_pairs(bins)).alias("_p")]
    if target:
        cols.append(F.col(target).alias("_y"))
    long = df.select(*cols).select("_p.variable", "_p.bin", "_p.value", *(["_y"] if target else []))
    aggs = [F.count(F.lit(1)).alias("n")]
    if target:
        aggs += [F.count_if(F.col("_y") == 1).alias("bad"), F.count_if(F.col("_y") == 0).alias("good")]
    if with_range:
        aggs += [F.min("value").alias("min"), F.max("value").alias("max")]
    return long.groupBy("variable", "bin").agg(*aggs)


def quantile_bin_counts(df: DataFrame, cols: Sequence[str], n_bins: int = 10) -> DataFrame:
    """``(column_name, bin, lo, hi, n)`` for quantile bins of each column; empty bins kept."""
    bins = fit_quantile_bins(df, cols, n_bins)
    return _counts_with_bounds(df, bins)


def width_bin_counts(df: DataFrame, cols: Sequence[str], n_bins: int = 10) -> DataFrame:
    """``(column_name, bin, lo, hi, n)`` for equal-width bins; every bin listed, even if empty."""
    bins = fit_width_bins(df, cols, n_bins)
    return _counts_with_bounds(df, bins)


def _counts_with_bounds(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    spark = df.sparkSession
    counts = bin_counts(df, bins)
    return (
        bin_table(bins, spark)
        .join(counts, ["variable", "bin"], "left")
        .select(
            F.col("variable").alias("column_name"),
            "bin",
            "lo",
            "hi",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def woe_from_counts(counts: DataFrame, group: str = "variable") -> DataFrame:
    """Adds ``bad_rate``, class shares, ``woe`` and ``iv`` to per-bin ``good``/``bad`` counts.

    ``woe = ln(good share / bad share)`` and ``iv = (good share - bad share) * woe``; both are
    0 in a bin lacking either class. Shares are within the variable.
    """
    w = Window.partitionBy(group)
    good_share = F.col("good") / F.sum("good").over(w)
    bad_share = F.col("bad") / F.sum("bad").over(w)
    both = (F.col("good") > 0) & (F.col("bad") > 0)
    out = counts.withColumns(
        {
            "bad_rate": F.col("bad") / F.col("n"),
            "good_share": good_share,
            "bad_share": bad_share,
        }
    )
    out = out.withColumn(
        "woe", F.when(both, F.ln(F.col("good_share") / F.col("bad_share"))).otherwise(F.lit(0.0))
    )
    return out.withColumn(
        "iv", F.when(both, (F.col("good_share") - F.col("bad_share")) * F.col("woe")).otherwise(F.lit(0.0))
    )


def woe_table(df: DataFrame, cols: Sequence[str], target: str, n_bins: int = 10, bins: Mapping[str, Bins] | None = None) -> DataFrame:
    """Per ``(variable, bin)``: ``lo, hi, n, good, bad, bad_rate, woe, iv`` over non-NULL values."""
    bins = bins if bins is not None else fit_quantile_bins(df, cols, n_bins)
    counts = bin_counts(df, bins, target)
    table = bin_table(bins, df.sparkSession).join(counts, ["variable", "bin"])
    return woe_from_counts(table).select(
        "variable", "bin", "lo", "hi", "n", "good", "bad", "bad_rate", "woe", "iv"
    )


def information_value(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    target: str,
    n_bins: int = 10,
    threshold: float = 0.02,
) -> DataFrame:
    """Rank variables by information value, NULLs forming a group of their own.

    Numeric columns get quantile bins, categorical columns one bin per stored value. Output
    ``(variable, iv, rank, kept)``; rank 1 is the highest IV, ties by name.
    """
    bins = fit_quantile_bins(df, numeric_cols, n_bins)
    keys = [
        F.struct(
            F.lit(v).alias("variable"),
            F.coalesce(b.index(F.col(v)).cast("string"), F.lit("<null>")).alias("bin"),
        )
        for v, b in bins.items()
    ]
    keys += [
        F.struct(
            F.lit(c).alias("variable"),
            F.when(F.col(c).isNull(), F.lit("\u0000null")).otherwise(F.concat(F.lit("="), F.col(c))).alias("bin"),
        )
        for c in categorical_cols
    ]
    missing = [c for c in numeric_cols if c not in bins]
    keys += [F.struct(F.lit(c).alias("variable"), F.lit("<null>").alias("bin")) for c in missing]
    long = df.select(F.explode(F.array(*keys)).alias("_k"), F.col(target).alias("_y"))
    counts = long.groupBy("_k.variable", "_k.bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_y") == 1).alias("bad"),
        F.count_if(F.col("_y") == 0).alias("good"),
    )
    iv = woe_from_counts(counts).groupBy("variable").agg(F.sum("iv").alias("iv"))
    return iv.select(
        "variable",
        "iv",
        F.row_number().over(Window.orderBy(F.desc("iv"), F.asc("variable"))).alias("rank"),
        (F.col("iv") >= F.lit(threshold)).alias("kept"),
    )


def woe_lookup(table_rows: Sequence, variable: str) -> list[tuple[int, float]]:
    return sorted((int(r["bin"]), float(r["woe"])) for r in table_rows if r["variable"] == variable)


def apply_woe(df: DataFrame, bins: Mapping[str, Bins], woe: Mapping[str, Mapping[int, float]], prefix: str = "woe_") -> DataFrame:
    """Replace each variable by its bin's WOE under frozen bins; NULL or an unseen bin gives 0."""
    cols = {}
    for v, b in bins.items():
        idx = b.index(F.col(v))
        expr = None
        for i, w in sorted(woe.get(v, {}).items()):
            expr = (F.when(idx == i, F.lit(float(w))) if expr is None else expr.when(idx == i, F.lit(float(w))))
        cols[f"{prefix}{v}"] = F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))
    return df.withColumns(cols)


def fit_woe(df: DataFrame, cols: Sequence[str], target: str, n_bins: int = 10) -> tuple[dict[str, Bins], dict[str, dict[int, float]], DataFrame]:
    """Fit quantile bins and their WOE; returns the bins, ``{variable: {bin: woe}}`` and the table."""
    bins = fit_quantile_bins(df, cols, n_bins)
    table = woe_table(df, cols, target, bins=bins)
    rows = table.select("variable", "bin", "woe").collect()
    woe: dict[str, dict[int, float]] = {}
    for r in rows:
        woe.setdefault(r["variable"], {})[int(r["bin"])] = float(r["woe"])
    return bins, woe, table


def monotone_bins(df: DataFrame, col: str, target: str, max_bins: int = 20) -> DataFrame:
    """The largest quantile bin count (``max_bins`` down to 1) whose bad rates are monotone.

    All candidate edges come from one quantile pass; every candidate binning is counted in one
    aggregation. Output ``(k, bin, min, max, n, bad, bad_rate)``.
    """
    probs = sorted({j / k for k in range(1, max_bins + 1) for j in range(k + 1)})
    vals = exact_quantiles(long_values(df, [col]), probs).get(col)
    if vals is None:
        return df.sparkSession.createDataFrame([], "k int, bin int, min double, max double, n long, bad long, bad_rate double")
    at = dict(zip(probs, vals))
    cands = {k: Bins(col, tuple(dedupe_edges([at[j / k] for j in range(k + 1)]))) for k in range(1, max_bins + 1)}
    x = F.col(col).cast("double")
    # Rows are counted once, between all edges of all candidates; each such cell lies in one bin of every candidate.
    edges = sorted({e for b in cands.values() for e in b.inner})
    cells = (
        df.where(x.isNotNull())
        .groupBy(bin_index(x, edges).alias("cell"))
        .agg(F.min(x).alias("min"), F.max(x).alias("max"), F.count(F.lit(1)).alias("n"), F.count_if(F.col(target) == 1).alias("bad"))
        .orderBy("cell")
        .collect()
    )
    rows = []
    for k in range(max_bins, 0, -1):
        by_bin: dict[int, list] = {}
        for r in cells:
            by_bin.setdefault(1 + sum(e < r["min"] for e in cands[k].inner), []).append(r)
        rows = []
        for i, part in by_bin.items():
            n, bad = sum(r["n"] for r in part), sum(r["bad"] for r in part)
            rows.append((k, i, part[0]["min"], part[-1]["max"], n, bad, bad / n))
        rates = [r[-1] for r in rows]
        if rates in (sorted(rates), sorted(rates, reverse=True)):
            break
    return df.sparkSession.createDataFrame(rows, "k int, bin int, min double, max double, n long, bad long, bad_rate double")


_RANGE = re.compile(r"^\s*([\[(])\s*([^,]+?)\s*,\s*([^\])]+?)\s*([\])])\s*$")


def parse_range(desc: str) -> tuple[float, float, bool, bool]:
    """``'(0.2, 0.4]'`` to ``(lo, hi, lo_closed, hi_closed)``; ``inf`` and ``-inf`` are unbounded."""
    m = _RANGE.match(desc)
    if not m:
        raise ValueError(f"not an interval: {desc!r}")
    lb, lo, hi, rb = m.groups()
    return float(lo), float(hi), lb == "[", rb == "]"


def range_predicate(c: str | Column, desc: str) -> Column:
    """A predicate honouring the interval's brackets; infinite bounds are not tested. NULL lies in no interval."""
    x = F.col(c) if isinstance(c, str) else c
    lo, hi, lo_closed, hi_closed = parse_range(desc)
    pred = x.isNotNull()
    if not math.isinf(lo):
        pred = pred & ((x >= F.lit(lo)) if lo_closed else (x > F.lit(lo)))
    if not math.isinf(hi):
        pred = pred & ((x <= F.lit(hi)) if hi_closed else (x < F.lit(hi)))
    return pred


def recode(df: DataFrame, ranges: Sequence[tuple[str, int, str]], suffix: str = "_recode") -> DataFrame:
    """Add ``<var><suffix>`` class codes from ``(variable, code, interval)`` rows.

    The smallest code whose interval contains the value wins; NULL or no match gives NULL.
    """
    by_var: dict[str, list[tuple[int, str]]] = {}
    for var, code, desc in ranges:
        by_var.setdefault(var.strip(), []).append((int(code), desc))
    cols = {}
    for var, items in by_var.items():
        expr = None
        for code, desc in sorted(set(items)):
            cond = range_predicate(F.col(var), desc)
            expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
        cols[f"{var}{suffix}"] = expr.cast("int")
    return df.withColumns(cols)
