"""Profiling and data-quality jobs on the raw extracts and the application mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.expressions import nans_as_nulls
from credere.operators import profile
from credere.operators.mart import with_period
from credere.operators.rank_correlation import rank_correlations
from credere.plans.common import applications_mart, mature_mart, small_table_rows
from credere.sources.tables import load_table

NUMERIC = [
    "requested_amount",
    "income",
    "total_debt",
    "used_limit",
    "credit_limit",
    "overdue_cnt",
    "inquiry_cnt_6m",
    "age",
]
CATEGORICAL = ["channel", "product", "crif_grade"]
TARGET = "default_yn"


def describe_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, extremes and seven exact percentiles of each numeric field."""
    return profile.describe(load_table(spark, data_dir, "applications"), NUMERIC)


def application_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (and NaN) count and rate of every application column, warning above 30%."""
    return profile.missing_summary(load_table(spark, data_dir, "applications"), 0.3)


def application_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per numeric field."""
    return profile.outlier_summary(load_table(spark, data_dir, "applications"), NUMERIC)


def application_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness and excess kurtosis per numeric field."""
    return profile.distribution_shape(load_table(spark, data_dir, "applications"), NUMERIC)


def application_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten stored values of each categorical field with their share of non-NULL values."""
    return profile.category_frequencies(load_table(spark, data_dir, "applications"), CATEGORICAL, 10)


def mart_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the mart's numeric features; ``high`` at |r| >= 0.9."""
    mart = applications_mart(spark, data_dir)
    return profile.correlation_pairs(mart, NUMERIC + ["debt_ratio"], 0.9)


def mart_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman's and Kendall's coefficients of the same pairs, which outliers and skew don't distort; ``high`` at |r| >= 0.8."""
    return rank_correlations(applications_mart(spark, data_dir), [*NUMERIC, "debt_ratio"], 0.8)


def application_variable_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application column: its profile and how well it separates good from bad applications."""
    return profile.variable_analysis(applications_mart(spark, data_dir, ratios=False), TARGET)


def correlated_feature_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features dropped for |r| >= 0.8 with an earlier feature in a fixed order."""
    mart = applications_mart(spark, data_dir)
    return profile.drop_correlated(mart, NUMERIC + ["debt_ratio", "util_rate"], 0.8)


def default_separation_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS of each numeric field between good and bad mature applications."""
    return profile.target_separation(mature_mart(spark, data_dir), NUMERIC, TARGET)


def application_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, NULLs, distinct values, moments or top value of every application column."""
    return profile.variable_profile(load_table(spark, data_dir, "applications"))


def application_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """String fields flagged categorical when distinct values are under half the rows."""
    return profile.detect_categoricals(load_table(spark, data_dir, "applications"), 0.5)


def validate_against_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared variables that are absent, all-NULL columns and surplus duplicate rows."""
    layout = small_table_rows(load_table(spark, data_dir, "variable_layout"))
    declared = [r["var_name"] for r in sorted(layout, key=lambda r: r["var_index"])]
    return profile.validate(load_table(spark, data_dir, "applications"), declared)


def dev_val_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable and period: totals, missing counts and rate, good and bad counts."""
    mature = with_period(mature_mart(spark, data_dir))
    variables = ["income", "total_debt", "age", "overdue_cnt", "crif_grade"]
    structs = [F.struct(F.lit(v).alias("variable"), F.col(v).isNull().alias("miss")) for v in variables]
    long = mature.select("sample", F.col(TARGET).alias("y"), F.explode(F.array(*structs)).alias("_v"))
    out = long.groupBy(F.col("_v.variable").alias("variable"), "sample").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_v.miss")).alias("missing"),
        F.count_if(~F.col("_v.miss") & (F.col("y") == 0)).alias("good"),
        F.count_if(~F.col("_v.miss") & (F.col("y") == 1)).alias("bad"),
    )
    return out.select(
        "variable", "sample", "total", "missing", (F.col("missing") / F.col("total")).alias("missing_rate"), "good", "bad"
    )


def default_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights ``N / (K * n_class)`` and the negative-to-positive ratio."""
    mature = mature_mart(spark, data_dir)
    counts = mature.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in counts)
    k = len(counts)
    by = {r[TARGET]: r["n"] for r in counts}
    neg_pos = (by.get(0, 0) / by[1]) if by.get(1) else None
    rows = [(int(c), int(n), total / (k * n), neg_pos) for c, n in sorted(by.items())]
    return spark.createDataFrame(rows, f"{TARGET} int, n long, weight double, neg_pos double")


def utilization_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly snapshots whose utilization is undefined or outside [0, 1]."""
    months = nans_as_nulls(load_table(spark, data_dir, "account_months"))
    undefined = F.col("credit_limit").isNull() | (F.col("credit_limit") == 0) | F.col("used_limit").isNull()
    util = F.col("used_limit") / F.col("credit_limit")
    row = months.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(undefined).alias("n_undefined"),
        F.count_if(~undefined & ((util < 0) | (util > 1))).alias("n_out"),
    )
    return row.select("n_rows", "n_undefined", "n_out", ((F.col("n_undefined") + F.col("n_out")) == 0).alias("ok"))


#: DuckDB: NULL (and NaN) count, rate and warning flag of every application column.
def missing_sql(columns: list[str], doubles: set[str]) -> str:
    parts = []
    for c in columns:
        test = f"({c} IS NULL OR isnan({c}))" if c in doubles else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {test}) AS nulls, count(*) AS n FROM applications")
    body = "\n UNION ALL ".join(parts)
    return f"SELECT column_name, nulls, nulls / n AS rate, nulls / n > 0.3 AS warn FROM ({body})"


#: DuckDB: top ten stored values per categorical column with their share of non-NULL values.
CATEGORY_FREQUENCIES_SQL = """
WITH v AS (SELECT 'channel' AS column_name, channel AS value FROM applications
           UNION ALL SELECT 'product', product FROM applications
           UNION ALL SELECT 'crif_grade', crif_grade FROM applications),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank,
             n / sum(n) OVER (PARTITION BY column_name) AS share FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n, share FROM r WHERE rank <= 10"""


def describe_sql(columns: list[str]) -> str:
    parts = []
    for c in columns:
        x = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        q = ", ".join(f"quantile_cont({x}, {p}) AS p{int(round(p * 100)):02d}" for p in (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99))
        parts.append(
            f"SELECT '{c}' AS column_name, count({x}) AS n, avg({x}) AS mean, stddev_samp({x}) AS sd, min({x}) AS min, max({x}) AS max, {q} FROM applications"
        )
    return "\n UNION ALL ".join(parts)


#: DuckDB: summary statistics of each numeric application column.
DESCRIBE_SQL = describe_sql(NUMERIC)


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC application month of current applications: applications, mature ones, defaults,
    the default rate among mature ones (NULL if none) and the share of referrals by partner."""
    from credere.functions.expressions import utc_month
    from credere.plans.common import applications_mart

    mart = applications_mart(spark, data_dir, ratios=False)
    out = mart.groupBy(utc_month("applied_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.count(TARGET).alias("n_mature"),
        F.count_if(F.col(TARGET) == 1).alias("n_default"),
        F.avg(TARGET).alias("default_rate"),
        F.avg(F.col("partner_id").isNotNull().cast("double")).alias("partner_share"),
    )
    return out


#: DuckDB: default rates by UTC application month.
VINTAGE_DEFAULT_SQL = """
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) AS rn
           FROM applications) WHERE rn = 1)
SELECT strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_apps, count(default_yn) AS n_mature,
       count(*) FILTER (WHERE default_yn = 1) AS n_default, avg(default_yn) AS default_rate,
       avg(CASE WHEN partner_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS partner_share
FROM m GROUP BY 1"""


def _num_sql(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _long_numeric_sql() -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_num_sql(c)} AS x FROM applications" for c in NUMERIC)


#: DuckDB: interquartile fences and values outside them per numeric column.
OUTLIER_SQL = f"""
WITH v AS ({_long_numeric_sql()}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v WHERE x IS NOT NULL GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, q1, q3, lower, upper, count(*) FILTER (WHERE x < lower OR x > upper) AS n_out,
       count(*) FILTER (WHERE x < lower OR x > upper) / count(x) AS rate
FROM f JOIN v USING (column_name) WHERE x IS NOT NULL GROUP BY ALL"""

#: DuckDB: population skewness and excess kurtosis per numeric column.
SHAPE_SQL = f"""
WITH v AS ({_long_numeric_sql()}),
m AS (SELECT column_name, avg(x) AS mu FROM v WHERE x IS NOT NULL GROUP BY column_name),
c AS (SELECT column_name, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4
      FROM v JOIN m USING (column_name) WHERE x IS NOT NULL GROUP BY column_name)
SELECT column_name, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis FROM c"""

#: DuckDB: distinct-to-row ratio of each string column of the extract.
CATEGORICALS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct, count(DISTINCT {c}) / count(*) AS ratio, "
    f"count(DISTINCT {c}) / count(*) < 0.5 AS is_category FROM applications"
    for c in ["channel", "product", "emp_months", "crif_grade", "memo"]
)

#: DuckDB: snapshots whose utilization is undefined or outside [0, 1].
UTILIZATION_SQL = """
WITH a AS (SELECT CASE WHEN isnan(used_limit) THEN NULL ELSE used_limit END AS u,
                  CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS c FROM account_months),
f AS (SELECT (c IS NULL OR c = 0 OR u IS NULL) AS undefined, u / nullif(c, 0) AS util FROM a)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE undefined) AS n_undefined,
       count(*) FILTER (WHERE NOT undefined AND (util < 0 OR util > 1)) AS n_out,
       count(*) FILTER (WHERE undefined) + count(*) FILTER (WHERE NOT undefined AND (util < 0 OR util > 1)) = 0 AS ok FROM f"""

#: DuckDB: balanced class weights of the default target.
CLASS_WEIGHTS_SQL = """
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) AS rn
           FROM applications) WHERE rn = 1 AND default_yn IS NOT NULL),
c AS (SELECT default_yn, count(*) AS n FROM m GROUP BY default_yn)
SELECT default_yn, n, (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight,
       (SELECT n FROM c WHERE default_yn = 0) / (SELECT n FROM c WHERE default_yn = 1) AS neg_pos FROM c"""
