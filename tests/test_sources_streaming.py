"""Restartable loads, upserts, JDBC round trips and stream decisions."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from credere.operators import strategy
from credere.plans import mart_jobs
from credere.sources import incremental, shared_files
from credere.streaming.decide import decide_stream


def _fresh():
    return tempfile.mkdtemp(prefix="credere-test-")


def test_application_load_restarts_where_it_stopped(spark, tiny_dir):
    # As text, because NaN does not equal itself.
    one_pass = {str(tuple(r)) for r in mart_jobs.incremental_load(spark, tiny_dir, target=_fresh()).collect()}
    target = _fresh()
    partial = mart_jobs.incremental_load(spark, tiny_dir, target=target, batches_per_commit=5, max_commits=2)
    assert partial.count() < len(one_pass)
    resumed = {str(tuple(r)) for r in mart_jobs.incremental_load(spark, tiny_dir, target=target, batches_per_commit=7).collect()}
    again = {str(tuple(r)) for r in mart_jobs.incremental_load(spark, tiny_dir, target=target).collect()}
    assert resumed == one_pass == again
    apps = spark.read.parquet(os.path.join(tiny_dir, "applications.parquet"))
    assert len(one_pass) == apps.select("app_id").distinct().count()


def test_account_refresh_keeps_rows_of_latest_batch_per_key(spark):
    t = dt.datetime
    rows = [
        (1, "202401", 1.0, t(2024, 2, 1, 5)), (1, "202401", 2.0, t(2024, 3, 1, 5)), (1, "202401", 2.0, t(2024, 3, 1, 9)),
        (2, "202401", 3.0, t(2024, 2, 1, 5)), (2, "2024-01", 4.0, t(2024, 3, 2, 5)),
    ]
    df = spark.createDataFrame(rows, "cust_id long, yymm string, used_limit double, reported_at timestamp")
    src = df.withColumn("_batch", F.to_date("reported_at").cast("string"))
    target = _fresh()
    incremental.apply_batches(spark, src, "_batch", target, mart_jobs._batch_replace_merge, batches_per_commit=1, max_commits=1)
    out = incremental.apply_batches(spark, src, "_batch", target, mart_jobs._batch_replace_merge, batches_per_commit=1)
    got = sorted((r["cust_id"], r["yymm"], r["used_limit"]) for r in out.collect())
    assert got == [(1, "202401", 2.0), (1, "202401", 2.0), (2, "2024-01", 4.0), (2, "202401", 3.0)]


def test_load_merges_once_however_many_commits_it_takes(spark):
    days = spark.range(60).selectExpr("id % 7 AS cust_id", "'202401' AS yymm", "id AS used_limit", "lpad(id, 2, '0') AS _batch")
    merged = []

    def merge(state, batch):
        merged.append(batch.count())
        return mart_jobs._batch_replace_merge(state, batch)

    target = _fresh()
    load = lambda **kw: incremental.apply_batches(spark, days, "_batch", target, merge, 5, key_cols=["cust_id", "yymm"], **kw)
    load(max_commits=4)
    out = load()
    assert merged == [20, 40]
    assert sorted(r["used_limit"] for r in out.collect()) == list(range(53, 60))


def test_stopped_load_merges_rows_committed_before(spark):
    days = spark.range(6).selectExpr("id % 2 AS cust_id", "'202401' AS yymm", "id AS used_limit", "string(id) AS _batch")
    target = _fresh()

    def stopped(state, batch):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        incremental.apply_batches(spark, days, "_batch", target, stopped, 2, key_cols=["cust_id", "yymm"])
    out = incremental.apply_batches(spark, days, "_batch", target, mart_jobs._batch_replace_merge, 2, key_cols=["cust_id", "yymm"])
    assert sorted(r["used_limit"] for r in out.collect()) == [4, 5]


def test_upsert_replaces_keys_and_keeps_repeats(spark):
    target = _fresh()
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    incremental.upsert_table(spark, target, first, ["k"])
    batch = spark.createDataFrame([(2, "c"), (2, "c"), (3, "d")], "k long, v string")
    out = sorted(tuple(r) for r in incremental.upsert_table(spark, target, batch, ["k"]).collect())
    assert out == [(1, "a"), (2, "c"), (2, "c"), (3, "d")]


def test_upsert_of_one_key_rewrites_one_bucket(spark):
    target = _fresh()
    first = spark.createDataFrame([(k, "old") for k in range(500)], "k long, v string")
    incremental.upsert_table(spark, target, first, ["k"])
    before = incremental.Ledger(spark, target).folders()
    out = incremental.upsert_table(spark, target, spark.createDataFrame([(7, "new")], "k long, v string"), ["k"])
    after = incremental.Ledger(spark, target).folders()
    assert len(before) == incremental.BUCKETS
    assert [b for b in after if after[b] != before[b]] == [b for b in after if "7" in _keys(spark, after[b])]
    assert sorted(tuple(r) for r in out.collect()) == [(k, "new" if k == 7 else "old") for k in range(500)]


def _keys(spark, folder):
    return {str(r["k"]) for r in spark.read.parquet(folder).collect()}


def test_text_file_is_written_once(spark, tmp_path):
    path = str(tmp_path / "a" / "x.json")
    assert shared_files.read_text(spark, path) is None and shared_files.file_names(spark, str(tmp_path / "a"), ".json") == []
    shared_files.write_text(spark, path, "é1")
    with pytest.raises(FileExistsError):
        shared_files.write_text(spark, path, "2")
    assert shared_files.read_text(spark, path) == "é1"
    assert shared_files.file_names(spark, str(tmp_path / "a"), ".json") == ["x.json"]


def test_stream_decisions_equal_batch_decisions(spark, tiny_dir):
    apps = spark.read.parquet(os.path.join(tiny_dir, "applications.parquet"))
    tiers = [strategy.Tier(800, "A", 1.0, 3.9, False), strategy.Tier(0, "D", None, None, True)]
    rules = [strategy.Override(1, "overdue_cnt >= 3", "REVIEW", None)]

    def decide(df):
        s = df.withColumn("score", F.lit(900.0) - F.lit(40.0) * F.coalesce("overdue_cnt", F.lit(0)))
        s = s.withColumn("_t", strategy.decide_by_tier("score", tiers)).select("*", "_t.grade", "_t.decision").drop("_t")
        return strategy.apply_overrides(s, rules).select("app_id", "loaded_at", "score", "grade", "decision", "override_flag")

    base = _fresh()
    out = decide_stream(spark, tiny_dir, apps.schema, decide, os.path.join(base, "out"), os.path.join(base, "ckpt"), file_pattern="applications.parquet")
    again = decide_stream(spark, tiny_dir, apps.schema, decide, os.path.join(base, "out"), os.path.join(base, "ckpt"), file_pattern="applications.parquet")
    batch = sorted(tuple(r) for r in decide(apps).collect())
    assert sorted(tuple(r) for r in out.collect()) == batch
    assert again.count() == len(batch)


def test_a_load_of_many_commits_reads_its_source_twice(spark, tmp_path):
    """Once for the names of its batches and once for their rows, however many commits it takes."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    days = spark.range(60).selectExpr("id", "cast(id % 12 AS string) AS day").mapInArrow(counted, "id long, day string")
    out = incremental.apply_batches(spark, days, "day", str(tmp_path / "t"), lambda state, batch: batch if state is None else state.union(batch), batches_per_commit=1)
    assert out.count() == 60
    assert read.value == 120
