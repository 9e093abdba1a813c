"""What borrowers owed and paid over the life of their loans.

Instalments and payments are summed per loan and date, or month, before a loan's history is put
together, so a loan's lists have at most one entry per calendar date however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credere.functions.expressions import nan_to_null, utc_date
from credere.sources.tables import load_table

#: Last month end that the tables cover.
OBSERVED_TO = "2024-12-31"
#: Amounts up to this much count as settled.
TOLERANCE = 0.005


def balances(instalments: DataFrame, payments: DataFrame) -> DataFrame:
    """``loan_id``, ``dues`` and ``paid`` of each loan with instalments or payments; the list of a loan without any is NULL.

    ``dues`` has ``due_dt`` and ``total``, the sum due up to that date; ``paid`` has ``month_end`` and ``amount``.
    Exact repeats of a payment count once, payments without a loan for none, and missing amounts as 0."""
    amount = lambda name: F.sum(F.coalesce(nan_to_null(name), F.lit(0.0)))
    dues = instalments.groupBy("loan_id", "due_dt").agg(amount("amount_due").alias("amount"))
    running = F.sum("amount").over(Window.partitionBy("loan_id").orderBy("due_dt"))
    dues = dues.select("loan_id", F.struct("due_dt", running.alias("total")).alias("due"))
    dues = dues.groupBy("loan_id").agg(F.array_sort(F.collect_list("due")).alias("dues"))
    known = payments.where("loan_id IS NOT NULL").dropDuplicates()
    paid = known.groupBy("loan_id", F.last_day(utc_date("paid_at")).alias("month_end")).agg(amount("amount").alias("amount"))
    paid = paid.groupBy("loan_id").agg(F.array_sort(F.collect_list(F.struct("month_end", "amount"))).alias("paid"))
    return dues.join(paid, "loan_id", "full")


def due_by(date: Column) -> Column:
    """Sum of the loan's instalments due up to ``date``."""
    return F.coalesce(F.array_max(F.filter("dues", lambda x: x["due_dt"] <= date))["total"], F.lit(0.0))


def paid_by(month_end: Column) -> Column:
    """Sum of the loan's payments up to the end of a month."""
    earlier = F.filter("paid", lambda x: x["month_end"] <= month_end)
    return F.coalesce(F.aggregate(earlier, F.lit(0.0), lambda total, x: total + x["amount"]), F.lit(0.0))


def _balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances(load_table(spark, data_dir, "instalments"), load_table(spark, data_dir, "loan_payments"))


def delinquency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and days overdue of each loan at every month end since its first instalment fell due.

    Payments settle the oldest instalments first. Later payments never change an earlier month end."""
    loans = _balances(spark, data_dir).withColumn("first", F.col("dues")[0]["due_dt"]).where(F.col("first") <= F.lit(OBSERVED_TO).cast("date"))
    months = F.sequence(F.trunc("first", "month"), F.lit(OBSERVED_TO).cast("date"), F.expr("INTERVAL 1 MONTH"))
    ends = loans.withColumn("month_end", F.explode(F.transform(months, F.last_day)))
    ends = ends.withColumns({"due_total": due_by(F.col("month_end")), "paid_total": paid_by(F.col("month_end"))})
    unsettled = F.filter("dues", lambda x: (x["due_dt"] <= F.col("month_end")) & (x["total"] - F.col("paid_total") > TOLERANCE))
    owed = F.col("due_total") - F.col("paid_total")
    return ends.select(
        "loan_id", "month_end", "due_total", "paid_total",
        F.when(owed > TOLERANCE, owed).otherwise(0.0).alias("arrears"),
        F.coalesce(F.datediff("month_end", F.array_min(unsettled)["due_dt"]), F.lit(0)).alias("days_overdue"),
    )


def vintage_curves(spark: SparkSession, data_dir: str, overdue_days: int = 90) -> DataFrame:
    """Share of each product's and opening quarter's loans that were ever seriously overdue, by months since opening.

    A curve ends where the quarter's youngest loans were last observed, so each point covers all loans."""
    loans = load_table(spark, data_dir, "loans").select("loan_id", "product", "opened_dt")
    quarter_end = F.add_months(F.trunc("opened_dt", "quarter"), 2)
    months = F.months_between(F.trunc(F.lit(OBSERVED_TO).cast("date"), "month"), quarter_end).cast("int")
    cohort = F.concat(F.year("opened_dt"), F.lit("Q"), F.quarter("opened_dt"))
    loans = loans.withColumns({"cohort": cohort, "months": months}).where("months >= 1").join(_balances(spark, data_dir), "loan_id", "left")

    def is_bad(month: Column) -> Column:
        end = F.last_day(F.add_months("opened_dt", month))
        return due_by(F.date_sub(end, overdue_days)) - paid_by(end) > TOLERANCE

    first_bad = F.array_min(F.filter(F.sequence(F.lit(1), F.col("months")), is_bad))
    counts = loans.select("product", "cohort", "months", first_bad.alias("first_bad")).groupBy("product", "cohort", "months", "first_bad").count()
    curves = counts.groupBy("product", "cohort", "months").agg(F.sum("count").alias("n_loans"), F.collect_list(F.struct("first_bad", "count")).alias("bad"))
    points = curves.withColumn("month_on_book", F.explode(F.sequence(F.lit(1), F.col("months"))))
    so_far = F.filter("bad", lambda x: x["first_bad"] <= F.col("month_on_book"))
    n_bad = F.aggregate(so_far, F.lit(0).cast("long"), lambda total, x: total + x["count"])
    points = points.select("product", "cohort", "month_on_book", "n_loans", n_bad.alias("n_bad"))
    return points.withColumn("bad_rate", F.col("n_bad") / F.col("n_loans"))


_PAYMENTS = """payments AS (
  SELECT loan_id, CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS paid_dt, CASE WHEN isnan(amount) THEN 0 ELSE amount END AS amount
  FROM (SELECT DISTINCT * FROM loan_payments) WHERE loan_id IS NOT NULL
), dues AS (
  SELECT loan_id, due_dt, CASE WHEN isnan(amount_due) THEN 0 ELSE amount_due END AS amount FROM instalments
)"""

#: Overdue amounts and days per month end, each from all instalments and payments up to then.
DELINQUENCY_SQL = f"""
WITH {_PAYMENTS}, ends AS (
  SELECT loan_id, last_day(CAST(unnest(generate_series(date_trunc('month', min(due_dt)), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM dues GROUP BY loan_id
), paid AS (
  SELECT e.loan_id, e.month_end, coalesce(sum(p.amount), 0) AS paid_total
  FROM ends e LEFT JOIN payments p ON p.loan_id = e.loan_id AND p.paid_dt <= e.month_end GROUP BY ALL
), running AS (
  SELECT loan_id, due_dt, sum(amount) OVER (PARTITION BY loan_id ORDER BY due_dt) AS total FROM dues
)
SELECT loan_id, month_end, max_by(total, due_dt) AS due_total, any_value(paid_total) AS paid_total,
  CASE WHEN max_by(total, due_dt) - any_value(paid_total) > 0.005 THEN max_by(total, due_dt) - any_value(paid_total) ELSE 0 END AS arrears,
  coalesce(month_end - min(due_dt) FILTER (total - paid_total > 0.005), 0) AS days_overdue
FROM paid JOIN running USING (loan_id) WHERE due_dt <= month_end GROUP BY loan_id, month_end
"""

#: Seriously overdue loans by months since opening, from every loan's state at every month end.
VINTAGE_CURVES_SQL = f"""
WITH {_PAYMENTS}, cohorts AS (
  SELECT loan_id, product, opened_dt, year(opened_dt) || 'Q' || quarter(opened_dt) AS cohort,
    date_diff('month', date_trunc('quarter', opened_dt) + INTERVAL 2 MONTH, DATE '2024-12-01') AS months FROM loans
), ends AS (
  SELECT *, unnest(range(1, months + 1)) AS m FROM cohorts
), states AS (
  SELECT *, last_day(CAST(date_trunc('month', opened_dt) + to_months(CAST(m AS INTEGER)) AS DATE)) AS month_end FROM ends
), bad AS (
  SELECT s.*, coalesce((SELECT sum(amount) FROM dues d WHERE d.loan_id = s.loan_id AND d.due_dt <= s.month_end - 90), 0)
    - coalesce((SELECT sum(amount) FROM payments p WHERE p.loan_id = s.loan_id AND p.paid_dt <= s.month_end), 0) > 0.005 AS is_bad FROM states s
), ever AS (
  SELECT *, bool_or(is_bad) OVER (PARTITION BY loan_id ORDER BY m) AS was_bad FROM bad
)
SELECT product, cohort, CAST(m AS INTEGER) AS month_on_book, count(*) AS n_loans, count(*) FILTER (was_bad) AS n_bad, n_bad / n_loans AS bad_rate
FROM ever GROUP BY ALL
"""
