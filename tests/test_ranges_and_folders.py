from pyspark.sql import functions as F

from credere.operators.binning import recode
from credere.streaming.decide import decide_stream


def test_null_lies_in_no_range(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    assert {r["x_recode"] for r in recode(df, [("x", 1, "(-inf, inf)")]).where("x IS NULL").collect()} == {None}


def test_stream_reads_one_file_and_a_folder_of_parts_alike(spark, tmp_path):
    table = spark.range(20)
    table.repartition(3).write.parquet(str(tmp_path / "parts"))
    table.coalesce(1).write.parquet(str(tmp_path / "one"))
    single = next((tmp_path / "one").glob("part-*.parquet"))
    for name, source in (("a", tmp_path / "parts"), ("b", single)):
        run = [str(source), table.schema, lambda df: df.withColumn("double", F.col("id") * 2), str(tmp_path / name), str(tmp_path / f"{name}-log")]
        for _ in range(2):  # the second run restarts from the checkpoint and adds nothing
            assert sorted(r["id"] for r in decide_stream(spark, *run).collect()) == list(range(20))
