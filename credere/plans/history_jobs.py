"""Jobs on what was known, and how accounts moved, over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credere.functions.expressions import nans_as_nulls
from credere.operators.timeline import known_behaviour
from credere.plans.common import applications_mart
from credere.sources.tables import load_table


def behaviour_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with the account behaviour of its customer as it was known when they applied.

    Snapshots reported and applications made later change no row, so a model trained on this table
    sees nothing that was not known when it would have scored."""
    apps = applications_mart(spark, data_dir, ratios=False).select("app_id", "cust_id", "applied_at", "default_yn")
    months = nans_as_nulls(load_table(spark, data_dir, "account_months")).withColumn("month", F.replace("yymm", F.lit("-"), F.lit("")))
    known = known_behaviour(apps, months)
    features = ["n_months", "last_month", "last_overdue", "max_overdue", "mean_util", "n_prior_apps"]
    return apps.join(known, "app_id").select("app_id", "cust_id", "applied_at", *features, "default_yn")


def _month_number(month: Column) -> Column:
    """Months since the year 0 of a month such as ``202405``; NULL if no calendar has it."""
    valid = F.regexp_like(month, F.lit(r"^[0-9]{4}(0[1-9]|1[0-2])$"))
    return F.when(valid, F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int") - 1)


def behaviour_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's account behaviour over six months, with whether they default in the following twelve.

    The last report of a month counts. Months in default are no starting points. Without a default, ``target``
    is 0 only if all twelve months are known to be good, and else NULL. Later months change nothing but ``target``."""
    months = nans_as_nulls(load_table(spark, data_dir, "account_months")).withColumn("month", F.replace("yymm", F.lit("-"), F.lit("")))
    months = months.withColumn("number", _month_number(F.col("month"))).where("number IS NOT NULL")
    version = F.struct("reported_at", "overdue_days", "used_limit", "credit_limit", "default_yn")
    states = months.groupBy("cust_id", "month", "number").agg(F.max(version).alias("last")).select("cust_id", "month", "number", "last.*")
    by_month = Window.partitionBy("cust_id").orderBy("number")
    past, future = by_month.rangeBetween(-5, 0), by_month.rangeBetween(1, 12)
    util = F.when(F.col("credit_limit") > 0, F.col("used_limit") / F.col("credit_limit"))
    target = F.when(F.max("default_yn").over(future) == 1, 1).when(F.count_if(F.col("default_yn") == 0).over(future) == 12, 0)
    rows = states.select(
        "cust_id", "month", F.count("*").over(past).alias("n_months"), F.max("overdue_days").over(past).alias("max_overdue"),
        F.count_if(F.col("overdue_days") > 0).over(past).alias("n_overdue"), F.avg(util).over(past).alias("mean_util"),
        target.alias("target"), "default_yn",
    )
    return rows.where(~F.col("default_yn").eqNullSafe(1)).drop("default_yn")


#: Behaviour and outcome per customer and month, by joining each month with its neighbours.
BEHAVIOUR_OUTCOME_SQL = """
WITH s AS (
  SELECT cust_id, replace(yymm, '-', '') AS month, strptime(month || '01', '%Y%m%d') AS day, overdue_days, default_yn,
    CASE WHEN credit_limit > 0 AND NOT isnan(credit_limit) AND NOT isnan(used_limit) THEN used_limit / credit_limit END AS util
  FROM account_months WHERE regexp_full_match(replace(yymm, '-', ''), '[0-9]{4}(0[1-9]|1[0-2])')
  QUALIFY row_number() OVER (PARTITION BY cust_id, month ORDER BY reported_at DESC, overdue_days DESC, used_limit DESC,
    CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END DESC NULLS LAST, default_yn DESC NULLS LAST) = 1
)
SELECT t.cust_id, t.month, count(*) FILTER (o.day <= t.day) AS n_months, max(o.overdue_days) FILTER (o.day <= t.day) AS max_overdue,
  count(*) FILTER (o.day <= t.day AND o.overdue_days > 0) AS n_overdue, avg(o.util) FILTER (o.day <= t.day) AS mean_util,
  CASE WHEN count(*) FILTER (o.day > t.day AND o.default_yn = 1) > 0 THEN 1
       WHEN count(*) FILTER (o.day > t.day AND o.default_yn = 0) = 12 THEN 0 END AS target
FROM s t JOIN s o ON o.cust_id = t.cust_id AND o.day BETWEEN t.day - INTERVAL 5 MONTH AND t.day + INTERVAL 12 MONTH
WHERE t.default_yn IS DISTINCT FROM 1 GROUP BY t.cust_id, t.month
"""


#: Buckets of overdue days: name and the greatest number of days in it.
OVERDUE_BUCKETS = [("0", 0), ("1-30", 30), ("31-60", 60), ("61-90", 90)]


def overdue_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts that move from one overdue bucket to another between neighbouring months.

    Of the reports of a customer and month the last one counts, with the greater overdue days among equals.
    Months that no calendar has are left out; a month without the next one has no transition."""
    months = load_table(spark, data_dir, "account_months")
    number = _month_number(F.replace("yymm", F.lit("-"), F.lit("")))
    latest = F.max(F.struct("reported_at", "overdue_days")).alias("last")
    states = months.where("cust_id IS NOT NULL").select("cust_id", number.alias("number"), "reported_at", "overdue_days")
    states = states.where("number IS NOT NULL").groupBy("cust_id", "number").agg(latest)
    bucket = F.lit("91+")
    for name, most in reversed(OVERDUE_BUCKETS):
        bucket = F.when(F.col("last.overdue_days") <= most, name).otherwise(bucket)
    states = states.select("cust_id", "number", bucket.alias("bucket"))
    # A state counts as the first month of one transition and as the second month of the one before.
    sides = F.array(F.struct("number", F.col("bucket").alias("from_bucket"), F.lit(None).cast("string").alias("to_bucket")), F.struct((F.col("number") - 1).alias("number"), F.lit(None).cast("string").alias("from_bucket"), F.col("bucket").alias("to_bucket")))
    pairs = states.select("cust_id", F.inline(sides)).groupBy("cust_id", "number").agg(F.max("from_bucket").alias("from_bucket"), F.max("to_bucket").alias("to_bucket"))
    counts = pairs.where("from_bucket IS NOT NULL AND to_bucket IS NOT NULL").groupBy("number", "from_bucket", "to_bucket").agg(F.count("*").alias("n"))
    totals = counts.groupBy("number", "from_bucket").agg(F.sum("n").alias("total"))
    name = F.format_string("%04d%02d", F.expr("number div 12").cast("int"), (F.col("number") % 12 + 1).cast("int"))
    return counts.join(F.broadcast(totals), ["number", "from_bucket"]).select(name.alias("month"), "from_bucket", "to_bucket", "n", (F.col("n") / F.col("total")).alias("rate"))


ROLL_RATES_SQL = """
WITH months AS (
  SELECT cust_id, replace(yymm, '-', '') AS month, reported_at, overdue_days FROM account_months
  WHERE regexp_full_match(replace(yymm, '-', ''), '[0-9]{4}(0[1-9]|1[0-2])')
), latest AS (
  SELECT cust_id, month, overdue_days FROM months
  QUALIFY row_number() OVER (PARTITION BY cust_id, month ORDER BY reported_at DESC, overdue_days DESC) = 1
), states AS (
  SELECT cust_id, month, strptime(month || '01', '%Y%m%d') AS first_day,
    CASE WHEN overdue_days <= 0 THEN '0' WHEN overdue_days <= 30 THEN '1-30' WHEN overdue_days <= 60 THEN '31-60'
         WHEN overdue_days <= 90 THEN '61-90' ELSE '91+' END AS bucket
  FROM latest
), moves AS (
  SELECT a.month, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS n
  FROM states a JOIN states b ON a.cust_id = b.cust_id AND b.first_day = a.first_day + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY month, from_bucket) AS rate FROM moves
"""

#: What was known at each application, by joining every earlier report.
KNOWN_BEHAVIOUR_SQL = """
WITH apps AS (
  SELECT app_id, cust_id, applied_at, default_yn FROM applications
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY loaded_at DESC) = 1
), known AS (
  SELECT a.app_id, replace(m.yymm, '-', '') AS month, m.overdue_days,
    CASE WHEN m.credit_limit > 0 AND NOT isnan(m.credit_limit) AND NOT isnan(m.used_limit) THEN m.used_limit / m.credit_limit END AS util
  FROM apps a JOIN account_months m ON a.cust_id = m.cust_id AND m.reported_at < a.applied_at
  QUALIFY row_number() OVER (PARTITION BY a.app_id, month ORDER BY m.reported_at DESC, m.overdue_days DESC, m.used_limit DESC, m.credit_limit DESC NULLS LAST) = 1
), features AS (
  SELECT app_id, count(*) AS n_months, max(month) AS last_month, max_by(overdue_days, month) AS last_overdue,
    max(overdue_days) AS max_overdue, avg(util) AS mean_util FROM known GROUP BY app_id
)
SELECT a.*, coalesce(n_months, 0) AS n_months, last_month, last_overdue, max_overdue, mean_util,
  (SELECT count(*) FROM apps b WHERE b.cust_id = a.cust_id AND b.applied_at < a.applied_at) AS n_prior_apps
FROM apps a LEFT JOIN features USING (app_id)
"""
