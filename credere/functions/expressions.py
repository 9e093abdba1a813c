"""Column expressions used across the library.

Everything here is a plain Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LN2 = math.log(2.0)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL. Spark orders NaN above every number, so ``NaN >= 700`` is true;
    turning it into NULL on entry keeps comparisons and aggregates honest."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = floating_columns(df)
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(c).cast(df.schema[c].dataType) for c in cols})


def ratio(num: str | Column, den: str | Column, plus: float = 1.0) -> Column:
    """``num / (den + plus)``; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(col_(num), col_(den) + F.lit(plus))


def debt_ratio() -> Column:
    """Total debt over income plus one."""
    return ratio("total_debt", "income")


def util_rate() -> Column:
    """Used revolving limit over the limit plus one."""
    return ratio("used_limit", "credit_limit")


def bin_index(c: str | Column, inner_edges: Sequence[float]) -> Column:
    """1 + the number of inner edges strictly below the value: right-closed bins ``(lo, hi]``
    whose first bin also holds the minimum, and open outer bins. NULL stays NULL."""
    x = col_(c)
    idx = F.lit(1)
    for e in inner_edges:
        idx = idx + (x > F.lit(float(e))).cast("int")
    return F.when(x.isNotNull(), idx)


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    return F.bround(col_(c), scale)


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clip into ``[lo, hi]`` keeping NULL as NULL (``least``/``greatest`` would skip NULL)."""
    x = col_(c)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def pdo_score(p: str | Column, pdo: float = 20.0, anchor: float = 600.0) -> Column:
    """Points-to-double-odds score ``anchor - pdo / ln 2 * ln(p / (1 - p))``, half-even rounded."""
    pc = col_(p)
    return F.bround(F.lit(anchor) - F.lit(pdo / LN2) * F.ln(pc / (F.lit(1.0) - pc)), 0)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(c: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp's UTC date."""
    return F.date_format(utc_date(c), "yyyy-MM")
