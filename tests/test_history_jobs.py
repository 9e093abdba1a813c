"""What was known at each application, and moves between overdue buckets."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from credere.operators.timeline import known_behaviour
from credere.plans import history_jobs, loan_jobs
from tests.oracle import assert_same, duck


def test_known_behaviour_matches_a_join_of_all_earlier_reports(spark, small_dir):
    assert_same(history_jobs.behaviour_at_application(spark, small_dir), duck(small_dir), history_jobs.KNOWN_BEHAVIOUR_SQL, ["app_id"])


def test_roll_rates_match_reference_sql(spark, small_dir):
    key = ["month", "from_bucket", "to_bucket"]
    assert_same(history_jobs.overdue_roll_rates(spark, small_dir), duck(small_dir), history_jobs.ROLL_RATES_SQL, key)


def test_behaviour_with_outcome_matches_reference_sql(spark, small_dir):
    out = history_jobs.behaviour_with_outcome(spark, small_dir)
    assert_same(out, duck(small_dir), history_jobs.BEHAVIOUR_OUTCOME_SQL, ["cust_id", "month"])


def test_loan_histories_match_reference_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same(loan_jobs.delinquency_history(spark, small_dir), con, loan_jobs.DELINQUENCY_SQL, ["loan_id", "month_end"], abs_tol=1e-6)
    assert_same(loan_jobs.vintage_curves(spark, small_dir), con, loan_jobs.VINTAGE_CURVES_SQL, ["product", "cohort", "month_on_book"])


def made_up_events(seed: int = 3):
    """One customer with most rows, restated months, and equal times."""
    rng = random.Random(seed)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(400))
    customer = lambda: rng.choice([1, 1, 1, 2, 3, None])
    apps = [(k, customer(), at()) for k in range(150)]
    limit = lambda: rng.choice([None, 0.0, 50.0, 200.0])
    snapshots = [(customer(), f"2023{rng.randint(1, 9):02d}", at(), rng.randint(0, 99), float(rng.randint(0, 99)), limit()) for _ in range(300)]
    return apps, snapshots + snapshots[:20]


def plain_known(apps, snapshots):
    low = lambda x: (x is not None, x)
    out = []
    for app_id, customer, at in apps:
        months = {}
        for cust_id, month, reported, overdue, used, limit in snapshots:
            if customer is not None and cust_id == customer and reported < at:
                months[month] = max(months.get(month, ()), (reported, overdue, used, low(limit)))
        utils = [used / limit[1] for _, _, used, limit in months.values() if limit[1]]
        last = max(months, default=None)
        prior = sum(c == customer and t < at for _, c, t in apps) if customer is not None else 0
        overdue = [m[1] for m in months.values()]
        out.append((app_id, len(months), last, months[last][1] if last else None, max(overdue, default=None), sum(utils) / len(utils) if utils else None, prior))
    return out


@pytest.mark.parametrize("stretch_rows", [1_000_000, 40])
def test_known_behaviour_of_customers_with_many_rows(spark, stretch_rows):
    apps, snapshots = made_up_events()
    tables = (
        spark.createDataFrame(apps, "app_id long, cust_id long, applied_at timestamp_ntz").withColumn("applied_at", F.col("applied_at").cast("timestamp")),
        spark.createDataFrame(snapshots, "cust_id long, month string, reported_at timestamp_ntz, overdue_days int, used_limit double, credit_limit double").withColumn("reported_at", F.col("reported_at").cast("timestamp")),
    )
    found = {r["app_id"]: tuple(r) for r in known_behaviour(*tables, stretch_rows=stretch_rows).collect()}
    for wanted in plain_known(apps, snapshots):
        assert found[wanted[0]] == pytest.approx(wanted)
    assert len(found) == len(apps)


def test_later_reports_change_no_row(spark, tiny_dir):
    apps = spark.read.parquet(f"{tiny_dir}/applications.parquet").dropDuplicates(["app_id"])
    months = spark.read.parquet(f"{tiny_dir}/account_months.parquet").withColumn("month", F.col("yymm"))
    cut = F.lit("2024-01-01").cast("timestamp")
    early = apps.where(F.col("applied_at") <= cut)
    with_all = known_behaviour(apps, months).join(early, "app_id", "left_semi")
    without = known_behaviour(early, months.where(F.col("reported_at") < cut))
    assert with_all.exceptAll(without).count() == without.exceptAll(with_all).count() == 0
