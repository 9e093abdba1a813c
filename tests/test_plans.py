"""Plan shapes: fitted transforms are projections, and long groups are split across tasks."""

import os

from pyspark.sql import functions as F

from credere.functions.prefix import running_totals
from credere.plans import binning_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frozen_scoring_is_a_projection(spark, tiny_dir):
    scored = binning_jobs.score_with_fixed_card(spark, tiny_dir)
    woe = binning_jobs.woe_encoding(spark, tiny_dir)
    for df in (scored, woe):
        plan = _plan(df)
        assert "Exchange" not in plan and "Python" not in plan and "Aggregate" not in plan


def test_running_totals_split_one_large_group(spark):
    df = spark.range(0, 20000).select(F.lit("g").alias("g"), (F.col("id") % 997).cast("double").alias("x"), F.lit(1).alias("v"))
    df = df.groupBy("g", "x").agg(F.sum("v").alias("v"))
    out = running_totals(df, ["g"], "x", ["v"], n_buckets=16)
    assert "_bucket" not in out.columns
    keyed = running_totals(df, ["g"], "x", ["v"], n_buckets=16)
    assert keyed.agg(F.max("cum_v")).collect()[0][0] == 20000
    plan = _plan(keyed)
    assert "Window" in plan and "_bucket" in plan


def test_applications_are_read_with_pruned_columns(spark, tiny_dir):
    from credere.plans.mart_jobs import resolve_versions

    plan = resolve_versions(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "memo" not in plan and os.path.basename(tiny_dir) in plan
