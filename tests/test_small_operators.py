"""Small preparation, combination and check operators."""

import pytest
from pyspark.sql import functions as F

from credere.operators import combine, models, profile
from credere.plans import mart_jobs
from credere.plans.model_jobs import with_shadows
from credere.sources.http import json_batches, post_batches, records_of


def test_check_probability_counts_nan_and_out_of_range(spark):
    df = spark.createDataFrame([(0.5,), (1.2,), (float("nan"),), (None,), (0.0,)], "prob double")
    r = profile.check_probability(df).collect()[0]
    assert (r["n_rows"], r["n_invalid"]) == (5, 3)
    assert profile.check_probability(df.withColumnRenamed("prob", "p")).collect()[0]["n_invalid"] == 0


def test_http_batches_post_every_record_once(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(25)], "k long, v string")
    batches = json_batches(df, [F.col("k")], 10)
    rows = sorted(batches.collect(), key=lambda r: r["batch_no"])
    assert [r["n_records"] for r in rows] == [10, 10, 5]
    # a made-up in-memory transport standing in for the endpoint
    import json

    sent = spark.sparkContext.accumulator(0)

    def transport():
        def send(url, body, headers):
            sent.add(len(json.loads(body)))
            return 201

        return send

    post_batches(batches, "http://endpoint.invalid/batches", transport_factory=transport)
    assert sent.value == 25


def test_http_export_fails_on_unexpected_status_and_keeps_nulls(spark, tiny_dir):
    # made-up transports standing in for the endpoint
    def answering(status):
        return lambda: lambda url, body, headers: status

    batches = mart_jobs.http_export_batches(spark, tiny_dir, "http://endpoint.invalid", answering(202), 100)
    records = [r for b in batches.collect() for r in records_of(b["payload"])]
    apps = spark.read.parquet(f"{tiny_dir}/applications.parquet")
    assert len(records) == apps.select("app_id").distinct().count()
    assert all("default_yn" in r for r in records) and any(r["default_yn"] is None for r in records)
    with pytest.raises(Exception, match="rejected with status 500"):
        mart_jobs.http_export_batches(spark, tiny_dir, "http://endpoint.invalid", answering(500), 100)


def test_preview_snapshot_concat(spark, tmp_path):
    df = spark.createDataFrame([(i, i * 2) for i in range(20)], "k long, v long")
    assert [r["k"] for r in combine.preview(df, [F.col("k").desc()], 3).collect()] == [19, 18, 17]
    assert combine.snapshot(df, "k", 5, "sample").count() == 5
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    df.write.parquet(a)
    df.write.parquet(b)
    assert combine.concat_files(spark, [a, b]).count() == 40


def test_shadow_copies_are_shuffled_in_partitions_of_bounded_size(spark):
    table = spark.range(4000).selectExpr("CAST(id AS DOUBLE) AS a", "1.0D AS label")
    shuffled = with_shadows(table, 4000, ["a"], seed=1, part_rows=100)
    assert shuffled.rdd.getNumPartitions() == 40
    rows = shuffled.collect()
    assert sorted(r["sh_a"] for r in rows) == sorted(r["a"] for r in rows)
    assert sum(r["sh_a"] == r["a"] for r in rows) < 200


def test_large_partitions_are_dealt_into_bounded_ones(spark):
    rows = spark.range(0, 1000, 1, 2)
    assert models.bounded_partitions(rows, 500) is rows
    dealt = models.bounded_partitions(rows, 100)
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 110
    assert sorted(r["id"] for r in dealt.collect()) == list(range(1000))
