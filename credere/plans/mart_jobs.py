"""Jobs that land, resolve, enrich, export and maintain the marts."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.expressions import debt_ratio, nans_as_nulls, utc_date, util_rate
from credere.operators import combine, prepare, sampling
from credere.operators.mart import current_applications
from credere.operators.versions import latest_by_key
from credere.plans.common import applications_mart, small_table_rows
from credere.session import work_dir
from credere.sources import files, incremental
from credere.sources.http import Transport, json_batches, post_batches, urllib_transport
from credere.sources.tables import load_table

#: Numeric mart fields that are imputed and clipped (keys and the target never are).
MART_NUMERIC = [
    "requested_amount",
    "income",
    "total_debt",
    "used_limit",
    "credit_limit",
    "overdue_cnt",
    "inquiry_cnt_6m",
    "age",
    "emp_months",
    "fraud_flag",
]
MART_COLUMNS = [
    "app_id", "cust_id", "partner_id", "partner_kind", "segment", "emp_type", "channel", "product",
    "applied_at", *MART_NUMERIC, "crif_grade", "default_yn", "debt_ratio", "util_rate", "split",
]


def resolve_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per application with the number of input rows and distinct loads.

    Only the reported columns travel through the shuffle: rows equal in ``app_id`` and
    ``loaded_at`` are copies, so resolving the projection gives the same record."""
    apps = load_table(spark, data_dir, "applications").select(
        "app_id", "loaded_at", "cust_id", "applied_at", "base_dt", "income", "default_yn"
    )
    out = latest_by_key(apps, ["app_id"], ["loaded_at"], count_rows="n_rows", count_versions="n_versions")
    return out.select(
        "app_id", "cust_id", "applied_at", "base_dt", "loaded_at", "income", "default_yn",
        F.col("n_rows").cast("long"), F.col("n_versions").cast("long"),
    )


def build_loan_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The modelling mart: current records, typed, enriched with borrower and partner fields,
    median-imputed and clipped to the 1st/99th percentiles, with ratios and a 70/15/15 split,
    written as Parquet partitioned by split with a manifest. Returns the written mart."""
    mart = current_applications(load_table(spark, data_dir, "applications"))
    mart = mart.withColumn("emp_months", F.expr("try_cast(trim(emp_months) as int)"))
    borrowers = load_table(spark, data_dir, "borrowers")
    partners = load_table(spark, data_dir, "partners").select("partner_id", F.col("kind").alias("partner_kind"))
    mart = combine.left_lookup(mart, borrowers, "cust_id", ["segment", "emp_type"])
    mart = combine.left_lookup(mart, partners, "partner_id", ["partner_kind"])
    mart = mart.withColumns({c: F.col(c).cast("double") for c in MART_NUMERIC})
    mart = mart.cache()
    med = prepare.medians(mart, MART_NUMERIC)
    filled = prepare.impute(mart, med)
    pct = prepare.percentiles(filled, MART_NUMERIC, [0.01, 0.99])
    clipped = prepare.winsorize(filled, {c: (v[0], v[1]) for c, v in pct.items() if v[0] is not None})
    clipped = clipped.withColumns({"debt_ratio": debt_ratio(), "util_rate": util_rate()})
    split = sampling.split_by_fractions(clipped, "app_id", 0.7, 0.15, seed=7)
    final = split.select(*MART_COLUMNS)
    path = out_dir or os.path.join(work_dir(spark, "loan_mart"), "mart")
    files.write_mart(final, path, partition_by=["split"])
    mart.unpersist()
    return spark.read.parquet(path).select(*MART_COLUMNS)


def ingest_with_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw extract cast to its declared layout (every row kept), written as Parquet with a
    manifest holding its row and column counts."""
    apps = load_table(spark, data_dir, "applications")
    layout = [(r["var_name"], r["var_type"]) for r in small_table_rows(load_table(spark, data_dir, "variable_layout"))]
    typed = prepare.apply_layout(apps, layout)
    path = out_dir or os.path.join(work_dir(spark, "ingest"), "applications")
    manifest = files.write_mart(typed, path)
    manifest_cols = len(manifest["columns"])
    if manifest_cols != len(apps.columns):
        raise RuntimeError("typed table lost columns")
    return spark.read.parquet(path)


def _latest_record_merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if state is None else state.unionByName(batch)
    return latest_by_key(rows, ["app_id"], ["loaded_at"])


def incremental_load(spark: SparkSession, data_dir: str, target: str | None = None, batches_per_commit: int = 25, max_commits: int | None = None) -> DataFrame:
    """Upsert application batches (by ``base_dt``) into the mart, keeping the greatest
    ``loaded_at`` per application; restartable through the ledger. Adds ``last_base_dt`` and
    ``late`` (batch more than a month after the application month)."""
    apps = load_table(spark, data_dir, "applications")
    target = target or work_dir(spark, "application_load")
    table = incremental.apply_batches(spark, apps, "base_dt", target, _latest_record_merge, batches_per_commit, max_commits, ["app_id"])
    month_start = F.trunc(utc_date("applied_at"), "month")
    return table.select(
        "app_id",
        "loaded_at",
        "income",
        F.col("base_dt").alias("last_base_dt"),
        (F.col("base_dt") > F.add_months(month_start, 1)).alias("late"),
    )


def _batch_replace_merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keys present in the batch are replaced by the batch's rows (all of them, repeats kept);
    within a multi-batch commit the latest batch date holding a key wins."""
    rows = batch if state is None else state.unionByName(batch)
    latest = rows.groupBy("cust_id", "yymm").agg(F.max("_batch").alias("_keep"))
    return rows.join(latest, ["cust_id", "yymm"]).where(F.col("_batch") == F.col("_keep")).drop("_keep")


def refresh_account_mart(spark: SparkSession, data_dir: str, target: str | None = None, batches_per_commit: int = 25, max_commits: int | None = None) -> DataFrame:
    """Upsert monthly snapshot batches (one per UTC report date) keyed by customer and month:
    each batch replaces every row of its keys. Restartable through the ledger."""
    months = load_table(spark, data_dir, "account_months")
    source = months.withColumn("_batch", utc_date("reported_at").cast("string"))
    target = target or work_dir(spark, "account_mart")
    table = incremental.apply_batches(spark, source, "_batch", target, _batch_replace_merge, batches_per_commit, max_commits, ["cust_id", "yymm"])
    return table.select(*months.columns)


def _resolved_months(months: DataFrame) -> DataFrame:
    keyed = months.withColumn("month", F.regexp_replace("yymm", "-", ""))
    return keyed


def latest_account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report per customer and normalized month (``'2024-05'`` equals ``'202405'``), with the
    number of distinct rows that had the key; ties go to greater overdue days, then used limit."""
    months = load_table(spark, data_dir, "account_months")
    keyed = _resolved_months(months)
    cols = [c for c in months.columns if c not in ("cust_id",)]
    order = ["reported_at", "overdue_days", "used_limit"]
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = keyed.groupBy("cust_id", "month").agg(
        F.max(packed).alias("_best"),
        F.count_distinct(F.struct(*[F.col(c) for c in months.columns])).alias("n_versions"),
    )
    return agg.select(
        "cust_id",
        "month",
        "_best.income",
        "_best.total_debt",
        "_best.used_limit",
        "_best.credit_limit",
        "_best.overdue_days",
        "_best.default_yn",
        "_best.reported_at",
        "n_versions",
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per borrower: resolved snapshot months, worst overdue, mean utilization, last
    month, current applications and those with a fraud flag."""
    borrowers = load_table(spark, data_dir, "borrowers").select("cust_id")
    snaps = nans_as_nulls(latest_account_months(spark, data_dir))
    util = F.when((F.col("credit_limit") > 0) & F.col("used_limit").isNotNull(), F.col("used_limit") / F.col("credit_limit"))
    per_snap = snaps.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.max("overdue_days").alias("max_overdue"),
        F.avg(util).alias("mean_util"),
        F.max("month").alias("last_month"),
    )
    apps = current_applications(load_table(spark, data_dir, "applications"))
    per_app = apps.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_apps"), F.count_if(F.col("fraud_flag") == 1).alias("n_fraud")
    )
    out = borrowers.join(per_snap, "cust_id", "left").join(per_app, "cust_id", "left")
    return out.select(
        "cust_id",
        F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"),
        F.col("max_overdue").cast("int"),
        "mean_util",
        "last_month",
        F.coalesce("n_apps", F.lit(0)).cast("long").alias("n_apps"),
        F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
    )


def partner_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, requested amount and default rate per referring partner and product; direct
    applications appear as partner ``DIRECT``. Aggregates first, then joins the partner codes."""
    apps = applications_mart(spark, data_dir, ratios=False)
    agg = apps.groupBy("partner_id", "product").agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.sum("requested_amount").alias("total_requested"),
        F.count("default_yn").alias("n_mature"),
        F.avg("default_yn").alias("default_rate"),
    )
    partners = load_table(spark, data_dir, "partners").select("partner_id", "partner_code")
    joined = agg.join(combine.maybe_broadcast(partners), "partner_id", "left")
    code = F.when(F.col("partner_id").isNull(), F.lit("DIRECT")).otherwise(F.col("partner_code"))
    return joined.select(
        "partner_id", code.alias("partner_code"), "product", "n_apps", "total_requested", "n_mature", "default_rate"
    )


def segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application row with its borrower's segment (left lookup on unique customer keys)."""
    apps = load_table(spark, data_dir, "applications").select("app_id", "loaded_at", "cust_id")
    borrowers = load_table(spark, data_dir, "borrowers")
    return combine.left_lookup(apps, borrowers, "cust_id", ["segment"]).select("app_id", "loaded_at", "cust_id", "segment")


def stacked_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and monthly snapshots stacked by column name, absent columns NULL."""
    apps = nans_as_nulls(load_table(spark, data_dir, "applications")).select(
        "cust_id", "income", "total_debt", F.lit("application").alias("source")
    )
    months = nans_as_nulls(load_table(spark, data_dir, "account_months")).select(
        "cust_id", "yymm", "income", "total_debt", F.lit("month").alias("source")
    )
    return combine.union_by_name([apps, months]).select("cust_id", "yymm", "income", "total_debt", "source")


def coerce_application_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with employer as a number (bad text NULL); partner and overdue count as text."""
    apps = load_table(spark, data_dir, "applications")
    out = prepare.coerce_types(apps, ["emp_months"], ["partner_id", "overdue_cnt"])
    return out.select("app_id", "loaded_at", "emp_months", "partner_id", "overdue_cnt")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based codes of each stored category value, in binary string order."""
    return prepare.label_codes(load_table(spark, data_dir, "applications"), ["channel", "product", "crif_grade"])


def hashed_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with the customer number replaced by its SHA-256 digest."""
    b = load_table(spark, data_dir, "borrowers")
    return b.select(
        prepare.hash_column("cust_id", "sha256").alias("cust_hash"),
        "birth_year", "gender", "region_code", "segment", "emp_type", "joined_dt", "vip",
    )


def prepared_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered preparation: income NULL to 0, age clipped to [19, 80], log income, debt-to-income
    and memo dropped."""
    mart = applications_mart(spark, data_dir, ratios=False)
    steps = [
        prepare.Step("fillna", "income", value=0.0),
        prepare.Step("clip", "age", lower=19, upper=80),
        prepare.Step("log1p", "income_log", source="income"),
        prepare.Step("eval", "dti", expr="try_divide(total_debt, income + 1)"),
        prepare.Step("drop", "memo"),
    ]
    return prepare.preprocess(mart, steps).select("app_id", "income", "age", "income_log", "dti")


def decision_page(spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 100) -> DataFrame:
    """Page 3 (100 rows) of current applications, newest first, with position and total."""
    mart = applications_mart(spark, data_dir, ratios=False)
    out = combine.paginate(mart, [F.col("applied_at").desc(), F.col("app_id").asc()], page, page_size)
    return out.select("pos", "app_id", "applied_at", "total")


def first_seen_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored channel values in first-seen load order, up to 100."""
    apps = load_table(spark, data_dir, "applications")
    return combine.first_seen_values(apps, "channel", ["loaded_at", "app_id"], 100)


def _plain_decimal(c: str):
    """A double as plain decimal text in its shortest form: no exponent, no trailing zeros."""
    text = F.col(c).cast("string").cast("decimal(38,12)").cast("string")
    trimmed = F.regexp_replace(text, "0+$", "")
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.regexp_replace(trimmed, r"\.$", ""))


def export_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Export application number, date (``yyyy-MM-dd`` UTC), product code and amount as CSV with a
    header (also JSON lines or Parquet), and read the file back as text."""
    mart = applications_mart(spark, data_dir, ratios=False)
    out = mart.select(
        F.col("app_id").cast("string").alias("application_no"),
        F.date_format(utc_date("applied_at"), "yyyy-MM-dd").alias("applied_date"),
        F.col("product").alias("product_code"),
        _plain_decimal("requested_amount").alias("amount"),
    )
    path = out_dir or os.path.join(work_dir(spark, "export"), f"decisions.{fmt}")
    if fmt == "csv":
        out.write.mode("overwrite").option("header", True).option("sep", ",").option("encoding", "UTF-8").option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).option("nullValue", "").csv(path)
        return spark.read.option("header", True).option("inferSchema", False).option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(path)
    files.export_file(out, path, fmt=fmt)
    reader = spark.read.json if fmt == "json" else spark.read.parquet
    return reader(path)


def paste_outputs_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paste a separately computed output frame (ratios of the same applications) onto the mart
    row by row, both in application-number order; the pasted id shows the alignment."""
    mart = applications_mart(spark, data_dir, ratios=False).select("app_id", "cust_id", "applied_at")
    outputs = applications_mart(spark, data_dir).select(
        F.col("app_id").alias("output_app_id"), "debt_ratio", "util_rate"
    )
    return combine.attach_by_position(mart, outputs, [F.col("app_id")], [F.col("output_app_id")])


def http_export_batches(
    spark: SparkSession,
    data_dir: str,
    endpoint: str,
    transport_factory: Callable[[], Transport] = urllib_transport,
    batch_size: int = 1000,
) -> DataFrame:
    """Post current applications to ``endpoint`` as numbered JSON batches, and return the batches sent.

    The batches are written first, so that a repeated task sends the same ones again. A status other
    than 200, 201 or 202 fails the job."""
    mart = applications_mart(spark, data_dir, ratios=False).select(
        "app_id", "cust_id", "product", "requested_amount", "applied_at", "default_yn"
    )
    path = os.path.join(work_dir(spark, "http_export"), "batches")
    json_batches(mart, [F.col("app_id")], batch_size).write.parquet(path)
    batches = spark.read.parquet(path)
    post_batches(batches, endpoint, transport_factory=transport_factory)
    return batches


_NUM = "CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END"

#: DuckDB: current record per application with the input rows and distinct loads of its key.
RESOLVE_VERSIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) AS rn,
                  count(*) OVER (PARTITION BY app_id) AS n_rows,
                  count(DISTINCT loaded_at) OVER (PARTITION BY app_id) AS n_versions
           FROM applications)
SELECT app_id, cust_id, applied_at, base_dt, loaded_at, income, default_yn, n_rows, n_versions
FROM r WHERE rn = 1"""

#: DuckDB: volume, amount and default rate per referring partner and product.
PARTNER_VOLUME_SQL = """
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) AS rn
           FROM applications) WHERE rn = 1)
SELECT m.partner_id, CASE WHEN m.partner_id IS NULL THEN 'DIRECT' ELSE p.partner_code END AS partner_code, m.product,
       count(*) AS n_apps, sum(CASE WHEN isnan(requested_amount) THEN NULL ELSE requested_amount END) AS total_requested,
       count(default_yn) AS n_mature, avg(default_yn) AS default_rate
FROM m LEFT JOIN partners p ON m.partner_id = p.partner_id
GROUP BY m.partner_id, p.partner_code, m.product"""

#: DuckDB: latest report per customer and normalized month with the distinct rows of the key.
LATEST_ACCOUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_months),
k AS (SELECT *, replace(yymm, '-', '') AS month FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY cust_id, month ORDER BY reported_at DESC, overdue_days DESC, used_limit DESC) AS rn,
             count(*) OVER (PARTITION BY cust_id, month) AS n_versions FROM k)
SELECT cust_id, month, income, total_debt, used_limit, credit_limit,
       overdue_days, default_yn, reported_at, n_versions
FROM r WHERE rn = 1"""

#: DuckDB: behavioural features per borrower.
CUSTOMER_FEATURES_SQL = f"""
WITH s AS ({LATEST_ACCOUNT_SQL}),
a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) AS rn
      FROM applications) WHERE rn = 1),
sm AS (SELECT cust_id, count(*) AS n_months, max(overdue_days) AS max_overdue,
              avg(CASE WHEN credit_limit > 0 AND NOT isnan(credit_limit) AND NOT isnan(used_limit) THEN used_limit / credit_limit END) AS mean_util,
              max(month) AS last_month FROM s GROUP BY cust_id),
am AS (SELECT cust_id, count(*) AS n_apps, count(*) FILTER (WHERE fraud_flag = 1) AS n_fraud FROM a GROUP BY cust_id)
SELECT b.cust_id, coalesce(sm.n_months, 0) AS n_months, sm.max_overdue, sm.mean_util, sm.last_month,
       coalesce(am.n_apps, 0) AS n_apps, coalesce(am.n_fraud, 0) AS n_fraud
FROM borrowers b LEFT JOIN sm USING (cust_id) LEFT JOIN am USING (cust_id)"""

#: DuckDB: 0-based codes of each stored category value in binary order.
CATEGORY_CODES_SQL = """
WITH v AS (SELECT DISTINCT 'channel' AS column_name, channel AS value FROM applications
           UNION SELECT 'product', product FROM applications
           UNION SELECT 'crif_grade', crif_grade FROM applications)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v WHERE value IS NOT NULL"""

_CURRENT_SQL = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) AS rn
   FROM applications) WHERE rn = 1)"""

#: DuckDB: months with employer as a number, partner and overdue count as text.
COERCE_SQL = """SELECT app_id, loaded_at, TRY_CAST(trim(emp_months) AS DOUBLE) AS emp_months,
  CAST(partner_id AS VARCHAR) AS partner_id, CAST(overdue_cnt AS VARCHAR) AS overdue_cnt FROM applications"""

#: DuckDB: every application row with its borrower's segment.
SEGMENT_LOOKUP_SQL = """SELECT a.app_id, a.loaded_at, a.cust_id, b.segment FROM applications a LEFT JOIN borrowers b ON a.cust_id = b.cust_id"""

#: DuckDB: borrowers keyed by the SHA-256 digest of the customer number.
HASHED_BORROWERS_SQL = """SELECT sha256(CAST(cust_id AS VARCHAR)) AS cust_hash, birth_year, gender, region_code, segment, emp_type, joined_dt, vip
FROM borrowers"""

#: DuckDB: ordered preparation steps on current applications.
PREPARED_SQL = f"""
WITH m AS (SELECT app_id, coalesce(CASE WHEN isnan(income) THEN NULL ELSE income END, 0) AS income, age,
                  CASE WHEN isnan(total_debt) THEN NULL ELSE total_debt END AS total_debt FROM {_CURRENT_SQL})
SELECT app_id, income, CAST(CASE WHEN age IS NULL THEN NULL WHEN age < 19 THEN 19 WHEN age > 80 THEN 80 ELSE age END AS INTEGER) AS age,
       ln(1 + greatest(income, 0)) AS income_log, total_debt / nullif(income + 1, 0) AS dti FROM m"""

#: DuckDB: page 3 of 100 current applications, newest first.
DECISION_PAGE_SQL = f"""
WITH m AS (SELECT app_id, applied_at, row_number() OVER (ORDER BY applied_at DESC, app_id) AS pos, count(*) OVER () AS total FROM {_CURRENT_SQL})
SELECT pos, app_id, applied_at, total FROM m WHERE pos BETWEEN 201 AND 300"""
