"""Hand-built cases for version resolution, running totals, sampling, lookups and positions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from credere.functions.prefix import running_totals
from credere.operators import combine, sampling
from credere.operators.versions import latest_by_key


def test_latest_by_key_collapses_repeats_and_keeps_latest(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, t1, 10.0), (1, t1, 10.0), (1, t2, 12.0), (2, t1, None), (2, t1, None), (3, t2, float("nan"))]
    df = spark.createDataFrame(rows, "app_id long, loaded_at timestamp, income double")
    out = {r["app_id"]: r for r in latest_by_key(df, ["app_id"], ["loaded_at"], "n_rows", "n_versions").collect()}
    assert out[1]["income"] == 12.0 and out[1]["n_rows"] == 3 and out[1]["n_versions"] == 2
    assert out[2]["income"] is None and out[2]["n_rows"] == 2 and out[2]["n_versions"] == 1
    assert math.isnan(out[3]["income"])


@pytest.mark.parametrize("buckets", [1, 4])
def test_running_totals_match_cumulative_sums(spark, buckets):
    rows = [("a", float(i % 7), i) for i in range(50)] + [("b", 1.0, 5), ("b", 3.0, 7)]
    df = spark.createDataFrame(rows, "g string, x double, v long").groupBy("g", "x").agg(F.sum("v").alias("v"))
    got = {(r["g"], r["x"]): r["cum_v"] for r in running_totals(df, ["g"], "x", ["v"], n_buckets=buckets).collect()}
    base = {(r["g"], r["x"]): r["v"] for r in df.collect()}
    for (g, x), c in got.items():
        assert c == sum(v for (g2, x2), v in base.items() if g2 == g and x2 <= x)


def test_seeded_rank_is_independent_of_partitioning(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "k")
    a = {r["k"]: r["_rank"] for r in sampling.seeded_rank(df.repartition(7), "k", 42).collect()}
    b = {r["k"]: r["_rank"] for r in sampling.seeded_rank(df.coalesce(1), "k", 42).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_sample_sizes_are_exact(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, y int")
    assert sampling.sample(df, "k", 100, 42).count() == 100
    assert sampling.sample(df, "k", 5000, 42).count() == 1000
    strat = sampling.sample_stratified(df, "k", "y", 100, 42)
    counts = {r["y"]: r["count"] for r in strat.groupBy("y").count().collect()}
    n1 = sum(1 for _, y in rows if y == 1)
    assert counts[1] == min(n1, max(1, math.floor(100 * n1 / 1000)))
    under = sampling.undersample(df, "k", "y", 3.0, 1)
    assert under.where("y = 1").count() == n1 and under.where("y = 0").count() == 3 * n1


def test_folds_and_splits_are_balanced(spark):
    rows = [(i, i % 3 == 0) for i in range(301)]
    df = spark.createDataFrame(rows, "k long, y boolean").withColumn("y", F.col("y").cast("int"))
    folds = sampling.assign_folds(df, "k", "y", 5, 42)
    for cls in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("y") == cls).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1
    split = sampling.split_stratified(df, "k", "y", 0.15, 0.15, 42)
    assert split.count() == 301 and split.select("k").distinct().count() == 301
    for cls in (0, 1):
        s = sum(1 for _, y in rows if int(y) == cls)
        test = split.where((F.col("y") == cls) & (F.col("split") == "test")).count()
        assert abs(test - 0.15 * s) <= 1


def test_left_lookup_keeps_null_keys_and_rejects_duplicate_sources(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, 99)], "id long, cust long")
    src = spark.createDataFrame([(10, "a"), (11, "b")], "cust long, seg string")
    got = sorted((r["id"], r["seg"]) for r in combine.left_lookup(left, src, "cust", ["seg"]).collect())
    assert got == [(1, "a"), (2, None), (3, "b"), (4, None)]
    dup = spark.createDataFrame([(10, "a"), (10, "c")], "cust long, seg string")
    with pytest.raises(ValueError):
        combine.left_lookup(left, dup, "cust", ["seg"])


def test_global_row_number_and_pages(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(237)], "k long, g long").repartition(6)
    numbered = combine.global_row_number(df, [F.col("g").desc(), F.col("k")], "pos")
    rows = sorted(numbered.collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(1, 238))
    assert [(r["g"], r["k"]) for r in rows] == sorted(((g, k) for k, g in [(i, i % 5) for i in range(237)]), key=lambda t: (-t[0], t[1]))
    page = combine.paginate(df, [F.col("k")], 3, 100).collect()
    assert [r["k"] for r in page] == list(range(200, 237)) and page[0]["total"] == 237


def test_first_seen_values_positions(spark):
    rows = [(3, "x"), (1, "y"), (2, None), (4, "y"), (5, "z"), (0, "x")]
    df = spark.createDataFrame(rows, "t long, v string")
    got = [(r["seq"], r["value"], r["first_pos"]) for r in combine.first_seen_values(df, "v", ["t"], 2).orderBy("seq").collect()]
    assert got == [(1, "x", 1), (2, "y", 2)]


def test_sampling_jobs_have_exact_sizes(spark, small_dir):
    from credere.plans import sampling_jobs
    from credere.plans.common import mature_mart

    mature = mature_mart(spark, small_dir)
    sizes = {r["default_yn"]: r["count"] for r in mature.groupBy("default_yn").count().collect()}
    N = sum(sizes.values())
    assert sampling_jobs.sample_applications(spark, small_dir).select("app_id").distinct().count() == 1000
    strat = {r["default_yn"]: r["count"] for r in sampling_jobs.stratified_sample(spark, small_dir).groupBy("default_yn").count().collect()}
    assert strat == {c: min(s, max(1, math.floor(1000 * s / N))) for c, s in sizes.items()}
    bal = {r["default_yn"]: r["count"] for r in sampling_jobs.balanced_goods(spark, small_dir).groupBy("default_yn").count().collect()}
    assert bal == {1: sizes[1], 0: min(3 * sizes[1], sizes[0])}
    folds = sampling_jobs.stratified_folds(spark, small_dir)
    assert folds.count() == N and folds.select("app_id").distinct().count() == N


def test_hash_cuts_find_exact_ranks_at_every_resolution(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FEW_ROWS", 1)
    df = spark.range(3000).select(F.col("id").alias("k"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("int").alias("y"))
    ranks = {None: [0, 10, 1000], 1: [999], 2: [5000]}
    parts = sampling.cut_at_ranks(df.repartition(5), "k", 7, ranks, "y")
    got = {(r["y"], r["_part"]): r["count"] for r in parts.groupBy("y", "_part").count().collect()}
    assert got == {(None, 1): 10, (None, 2): 990, (1, 0): 999, (1, 1): 1, (2, 0): 1000}
    first = {r["k"] for r in sampling.seeded_rank(df, "k", 7).where("_rank <= 100").collect()}
    assert {r["k"] for r in sampling.sample(df, "k", 100, 7).collect()} == first


def test_samples_of_nothing_and_of_missing_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 0), (3, 1)], "k long, y int")
    assert sampling.sample(df.where("y > 1"), "k", 5).count() == 0
    assert sampling.sample(df, "k", 0).count() == 0
    assert sampling.sample(df, "k", 2).count() == 2


def test_only_long_groups_are_split(spark):
    rows = [(g, float(i * 7 % 50), i) for g, n in [("long", 50), ("short", 9), (None, 5)] for i in range(n)]
    df = spark.createDataFrame(rows, "g string, x double, v int").withColumn("one", F.lit(1))
    plain = running_totals(df, ["g"], "x", ["v", "one"], n_buckets=1, tie_cols=["v"])
    split = running_totals(df, ["g"], "x", ["v", "one"], n_buckets=None, tie_cols=["v"], rows_per_task=20)
    assert sorted(map(str, split.collect())) == sorted(map(str, plain.collect()))
