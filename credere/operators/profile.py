"""Profiling: statistics, missingness, outliers, shape, frequencies, correlation and separation.

Each operator handles all requested columns in a fixed number of passes: a wide aggregate, or
an unpivot to ``(column, value)`` grouped once. Results are long tables with one row per
column (or per column and value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.expressions import nan_to_null
from credere.functions.prefix import running_totals, top_k_per_group
from credere.functions.quantiles import exact_quantiles, long_values

PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _names_df(spark, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], f"{name} string, _pos int")


def _quantile_df(spark, q: dict, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    rows = [(c, *[float(v) for v in vals]) for c, vals in q.items()]
    schema = "column_name string, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def _moments_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = long_values(df, cols, "column_name", "value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def describe(df: DataFrame, cols: Sequence[str], percentiles: Sequence[float] = PERCENTILES) -> DataFrame:
    """Per column: n, mean, sample sd (NULL below two values), min, max and exact percentiles."""
    spark = df.sparkSession
    names = [f"p{int(round(p * 100)):02d}" for p in percentiles]
    q = exact_quantiles(long_values(df, cols, "column_name", "value"), percentiles, "column_name", "value")
    out = (
        _names_df(spark, cols)
        .join(_moments_long(df, cols), "column_name", "left")
        .join(_quantile_df(spark, q, percentiles, names), "column_name", "left")
        .orderBy("_pos")
    )
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "sd",
        "min",
        "max",
        *names,
    )


def _null_test(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def missing_summary(df: DataFrame, threshold: float = 0.3, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL (or NaN) count, rate over all rows, and ``warn`` when the rate exceeds the threshold."""
    cols = list(cols or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(_null_test(df, c)).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = row.selectExpr("_n", f"stack({len(cols)}, {pairs}) as (column_name, nulls)")
    rate = F.col("nulls") / F.col("_n")
    return long.select(
        "column_name",
        F.col("nulls").cast("long").alias("nulls"),
        rate.alias("rate"),
        (rate > F.lit(threshold)).alias("warn"),
    ).orderBy(F.desc("rate"), "column_name")


def outlier_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Interquartile fences per column and the count and rate of values strictly outside them."""
    spark = df.sparkSession
    q = exact_quantiles(long_values(df, cols, "column_name", "value"), [0.25, 0.75], "column_name", "value")
    fences = _quantile_df(spark, q, [0.25, 0.75], ["q1", "q3"]).withColumns(
        {
            "lower": F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")),
            "upper": F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")),
        }
    )
    long = long_values(df, cols, "column_name", "value")
    counted = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_nn"),
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_out"),
    )
    out = _names_df(spark, cols).join(fences, "column_name", "left").join(counted, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name",
        "q1",
        "q3",
        "lower",
        "upper",
        F.coalesce(F.col("n_out"), F.lit(0)).cast("long").alias("n_out"),
        F.try_divide(F.col("n_out"), F.col("_nn")).alias("rate"),
    )


def distribution_shape(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness ``m3 / m2^1.5`` and excess kurtosis ``m4 / m2^2 - 3``."""
    spark = df.sparkSession
    long = long_values(df, cols, "column_name", "value")
    mom = long.groupBy("column_name").agg(
        F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"),
        F.var_pop("value").alias("_m2"),
    )
    out = _names_df(spark, cols).join(mom, "column_name", "left").orderBy("_pos")
    ok = F.col("_m2") > 0
    return out.select(
        "column_name",
        F.when(ok, F.col("skewness")).alias("skewness"),
        F.when(ok, F.col("kurtosis")).alias("kurtosis"),
    )


def category_frequencies(df: DataFrame, cols: Sequence[str], top_n: int = 10) -> DataFrame:
    """Top values per column by count (ties by value), with their share of non-NULL values."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*structs)).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    top = top_k_per_group(counts, ["column_name"], [F.desc("n"), F.asc("value")], top_n, "value")
    ranked = top.join(F.broadcast(totals), "column_name").withColumn("share", F.col("n") / F.col("_total"))
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "n", "share")


def correlation_pairs(df: DataFrame, cols: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Pairwise-complete Pearson correlation of every unordered pair (``col_a < col_b``).

    All pairs come from one aggregate of co-moment sums. ``r`` is NULL with fewer than two
    complete rows or a constant side.
    """
    spark = df.sparkSession
    names = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = nan_to_null(F.col(a).cast("double")), nan_to_null(F.col(b).cast("double"))
        both = x.isNotNull() & y.isNotNull()
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        aggs += [F.count_if(both).alias(f"n{i}"), r.alias(f"r{i}")]
    row = df.agg(*aggs).collect()[0]
    rows = []
    for i, (a, b) in enumerate(pairs):
        r = row[f"r{i}"]
        if r is not None and (r != r):
            r = None
        n = int(row[f"n{i}"])
        if n < 2:
            r = None
        rows.append((a, b, n, r, bool(r is not None and abs(r) >= threshold)))
    return spark.createDataFrame(rows, "col_a string, col_b string, n long, r double, high boolean")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> dict[tuple[str, str], float | None]:
    """Pairwise-complete Pearson r for every ordered pair, from one aggregate."""
    out: dict[tuple[str, str], float | None] = {}
    for r in correlation_pairs(df, cols, 1.0).collect():
        out[(r["col_a"], r["col_b"])] = r["r"]
        out[(r["col_b"], r["col_a"])] = r["r"]
    return out


def drop_correlated(df: DataFrame, ordered_cols: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Drop a feature when ``|r| >= threshold`` with any earlier feature, dropped or not."""
    corr = correlation_matrix(df, ordered_cols)
    rows = []
    for i, c in enumerate(ordered_cols):
        by = None
        for e in ordered_cols[:i]:
            r = corr.get((e, c))
            if r is not None and abs(r) >= threshold:
                by = e
                break
        rows.append((c, i + 1, by is None, by))
    return df.sparkSession.createDataFrame(rows, "feature string, position int, kept boolean, dropped_by string")


def kolmogorov_sf(z: Column, terms: int = 100) -> Column:
    """Survival function of the Kolmogorov distribution, ``2 sum (-1)^(k-1) exp(-2 k^2 z^2)``."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * z * z),
    )
    p = F.lit(2.0) * series
    return F.when(z < F.lit(0.27), F.lit(1.0)).otherwise(F.greatest(F.least(p, F.lit(1.0)), F.lit(0.0)))


def target_separation(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Two-sample KS between good (0) and bad (1) values of each column, ties handled per value.

    Counts per distinct value, bucketed running totals, and one maximum per column.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols
    ])).alias("_kv"), F.col(target).alias("_y")).select("_kv.*", "_y").where(
        F.col("value").isNotNull() & F.col("_y").isin(0, 1)
    )
    counts = long.groupBy("column_name", "value").agg(
        F.count_if(F.col("_y") == 0).alias("g"),
        F.count_if(F.col("_y") == 1).alias("b"),
        F.sum(F.when(F.col("_y") == 0, F.col("value"))).alias("gs"),
        F.sum(F.when(F.col("_y") == 1, F.col("value"))).alias("bs"),
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("g").alias("tot_good"), F.sum("b").alias("tot_bad"), F.sum("gs").alias("sum_good"), F.sum("bs").alias("sum_bad")
    ).where((F.col("tot_good") > 0) & (F.col("tot_bad") > 0))
    cum = running_totals(counts, ["column_name"], "value", ["g", "b"])
    gaps = cum.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.max(F.abs(F.col("cum_g") / F.col("tot_good") - F.col("cum_b") / F.col("tot_bad"))).alias("ks")
    )
    out = totals.join(gaps, "column_name")
    en = F.col("tot_good") * F.col("tot_bad") / (F.col("tot_good") + F.col("tot_bad"))
    return out.select(
        "column_name",
        "ks",
        kolmogorov_sf(F.sqrt(en) * F.col("ks")).alias("p_value"),
        (F.col("sum_good") / F.col("tot_good")).alias("good_mean"),
        (F.col("sum_bad") / F.col("tot_bad")).alias("bad_mean"),
        F.col("tot_good").cast("long").alias("n_good"),
        F.col("tot_bad").cast("long").alias("n_bad"),
    )


def simple_type(dt: T.DataType) -> str:
    return dt.simpleString()


def variable_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, NULL count, distinct count; moments for numbers, the most frequent
    value (ties to the smallest) for the rest."""
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    other = [f.name for f in fields if f.name not in numeric]
    nulls = df.agg(*[F.count_if(_null_test(df, f.name)).alias(f.name) for f in fields]).collect()[0]
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
        for f in fields
    ]
    clean = df.withColumns({c: nan_to_null(c) for c in numeric if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))})
    long = clean.select(F.explode(F.array(*structs)).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    # Per-value counts once; distinct counts and top values both come from this table.
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    top = top_k_per_group(
        counts.where(F.col("column_name").isin(other)), ["column_name"], [F.desc("n"), F.asc("value")], 1, "value"
    ).select("column_name", F.col("value").alias("top_value"), F.col("n").alias("top_n"))
    moments = _moments_long(clean, numeric).select("column_name", "mean", "sd", "min", "max") if numeric else None
    base = spark.createDataFrame(
        [(f.name, i, simple_type(f.dataType), int(nulls[f.name])) for i, f in enumerate(fields)],
        "column_name string, _pos int, spark_type string, nulls long",
    )
    out = base.join(distinct, "column_name", "left").join(top, "column_name", "left")
    if moments is not None:
        out = out.join(moments, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name",
        "spark_type",
        "nulls",
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        "mean",
        "sd",
        "min",
        "max",
        "top_value",
        F.col("top_n").cast("long").alias("top_n"),
    )


def variable_analysis(df: DataFrame, target: str) -> DataFrame:
    """Profile and Kolmogorov-Smirnov separation of every column but ``target``, one row each.

    Numbers have moments, extremes and ``ks``, the largest gap between the distributions of good and bad rows
    (NULL if either has no value). Other columns have the number of distinct values, compared as stored."""
    fields = [f for f in df.schema.fields if f.name != target]
    numbers = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    aggs, parts = [F.count("*").alias("rows")], []
    for k, f in enumerate(fields):
        value = _present(f)
        aggs.append(F.count(value).alias(f"count_{k}"))
        number = value.cast("double") if f.name in numbers else F.lit(None).cast("double")
        aggs += [fn(number).alias(f"{name}_{k}") for name, fn in (("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max))]
        columns = [F.col(f"{name}_{k}").alias(name) for name in ("count", "mean", "sd", "min", "max")]
        parts.append(F.struct(F.lit(f.name).alias("column_name"), *columns))
    rows = df.agg(*aggs).select("rows", F.inline(F.array(*parts)))
    # Apart from the sums, so that no distinct value carries those of all columns. Two hashes stand for a value.
    texts = [f for f in fields if f.name not in numbers]
    hashed = [F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).isNotNull().alias("present"), *[F.xxhash64(F.lit(seed), f.name).alias(f"h{seed}") for seed in (0, 1)]) for f in texts]
    if texts:
        values = df.select(F.inline(F.array(*hashed))).groupBy("column_name", "h0", "h1").agg(F.max(F.col("present").cast("long")).alias("present"))
        rows = rows.join(values.groupBy("column_name").agg(F.sum("present").alias("unique")), "column_name", "left")
        rows = rows.withColumn("unique", F.when(F.col("column_name").isin([f.name for f in texts]), F.coalesce("unique", F.lit(0))))
    else:
        rows = rows.withColumn("unique", F.lit(None).cast("long"))
    gaps = target_separation(df, numbers, target).select("column_name", "ks")
    missing = F.try_divide(F.col("rows") - F.col("count"), "rows")
    return rows.join(gaps, "column_name", "left").select(
        "column_name", "count", missing.alias("missing_rate"), "mean", "sd", "min", "max", "ks", F.col("unique").alias("unique_count")
    )


def _present(field: T.StructField) -> Column:
    """The column, with NaN as NULL."""
    return nan_to_null(field.name) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.col(field.name)


def detect_categoricals(df: DataFrame, max_ratio: float = 0.5) -> DataFrame:
    """String columns whose distinct-to-row ratio is below ``max_ratio`` are categorical."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*structs)).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    distinct = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    n = df.count()
    spark = df.sparkSession
    base = _names_df(spark, cols)
    out = base.join(distinct, "column_name", "left").orderBy("_pos")
    d = F.coalesce(F.col("distinct"), F.lit(0)).cast("long")
    ratio = d / F.lit(n) if n else F.lit(None).cast("double")
    return out.select("column_name", d.alias("distinct"), ratio.alias("ratio"), (ratio < F.lit(max_ratio)).alias("is_category"))


def validate(df: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Findings: declared variables with no column (``absent``), columns entirely NULL or NaN
    (``all_null``), and always ``duplicate_rows`` = rows minus distinct rows."""
    spark = df.sparkSession
    present = {c.strip().lower() for c in df.columns}
    rows = [("absent", v, 1) for v in declared if v.strip().lower() not in present]
    non_null = df.agg(*[F.count_if(~_null_test(df, c)).alias(c) for c in df.columns]).collect()[0]
    rows += [("all_null", c, 1) for c in df.columns if non_null[c] == 0]
    total = df.count()
    distinct = df.distinct().count()
    rows.append(("duplicate_rows", None, total - distinct))
    return spark.createDataFrame(rows, "check string, item string, n long")


def check_probability(df: DataFrame, prob_col: str = "prob") -> DataFrame:
    """Rows whose probability is NULL, NaN or outside [0, 1]; a frame without the column has none."""
    if prob_col not in df.columns:
        return df.sparkSession.createDataFrame([(0, 0)], "n_rows long, n_invalid long")
    p = F.col(prob_col).cast("double")
    bad = p.isNull() | F.isnan(p) | (p < 0) | (p > 1)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_invalid"))


def row_count(df: DataFrame) -> int:
    return df.count()
