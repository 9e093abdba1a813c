"""Lookups, positional pastes, unions, output joins, pages and first-seen values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest lookup table broadcast without a shuffle join, in rows.
BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only after checking the table's row count."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def assert_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    dup = df.where(*[F.col(k).isNotNull() for k in key_cols]).groupBy(*key_cols).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"lookup keys {list(key_cols)} are not unique, e.g. {dup[0].asDict()}")


def left_lookup(df: DataFrame, src: DataFrame, key: str, columns: Sequence[str], check_unique: bool = True) -> DataFrame:
    """Left equi-lookup of ``columns`` from ``src`` on ``key``; source keys must be unique.

    Rows with a NULL key cannot match, so they bypass the join; a feed where most keys are NULL
    therefore does not pile onto one reducer.
    """
    if check_unique:
        assert_unique(src, [key])
    right = maybe_broadcast(src.select(key, *columns).where(F.col(key).isNotNull()))
    keyed = df.where(F.col(key).isNotNull()).join(right, key, "left")
    unkeyed = df.where(F.col(key).isNull()).select("*", *[F.lit(None).cast(src.schema[c].dataType).alias(c) for c in columns])
    return keyed.unionByName(unkeyed)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column absent from a frame is NULL in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """1-based position in a total order, computed without a single-task window.

    The frame is range-sorted and written once; rows are numbered inside each sorted partition,
    and the row counts of earlier partitions (one number per partition) are added as offsets.
    """
    import os

    from credere.session import work_dir

    spark = df.sparkSession
    # the sorted rows are written with their partition and row ids, so positions stay stable if
    # any part is recomputed and no cached copy outlives the job
    path = os.path.join(work_dir(spark, "row_number"), "sorted")
    df.sort(*order).withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}).write.parquet(path)
    sorted_df = spark.read.parquet(path)
    counts = sorted(
        (r["_pid"], r["n"]) for r in sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    out = sorted_df.join(F.broadcast(off), "_pid").withColumn(
        name, F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1
    )
    return out.drop("_pid", "_mid", "_off")


def attach_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[Column], right_order: Sequence[Column]) -> DataFrame:
    """Paste ``right``'s columns onto ``left`` row by row, matching positions in the stated orders.
    Both sides must have the same number of rows."""
    nl, nr = left.count(), right.count()
    if nl != nr:
        raise ValueError(f"row counts differ: {nl} and {nr}")
    a = global_row_number(left, left_order, "_pos")
    b = global_row_number(right, right_order, "_pos")
    return a.join(b, "_pos").drop("_pos")


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1, page_size: int = 100) -> DataFrame:
    """One 1-based page of rows in ``order`` with its position ``pos`` and the total row count."""
    start = (page - 1) * page_size
    total = df.count()
    rows = df.orderBy(*order).limit(start + page_size)
    from pyspark.sql import Window

    numbered = rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("pos") > start).withColumn("total", F.lit(total).cast("long"))


def first_seen_values(df: DataFrame, column: str, order_cols: Sequence[str], top_n: int = 100) -> DataFrame:
    """Distinct non-NULL values of ``column`` as text in first-seen order, up to ``top_n``.

    ``first_pos`` is the 1-based position of the value's first row in ``order_cols`` order:
    one plus the rows strictly before that row.
    """
    from pyspark.sql import Window

    key = F.struct(*[F.col(c) for c in order_cols])
    firsts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.min(key).alias("_first"))
        .orderBy("_first", "value")
        .limit(top_n)
        .collect()
    )
    if not firsts:
        return df.sparkSession.createDataFrame([], "seq int, value string, first_pos long")
    before = []
    for i, r in enumerate(firsts):
        f = r["_first"]
        cond = None
        for j in range(len(order_cols) - 1, -1, -1):
            c, v = F.col(order_cols[j]), F.lit(f[j])
            step = c < v
            cond = step if cond is None else (step | ((c == v) & cond))
        before.append(F.count_if(cond).alias(f"b{i}"))
    counts = df.agg(*before).collect()[0]
    rows = [(i + 1, r["value"], int(counts[f"b{i}"]) + 1) for i, r in enumerate(firsts)]
    return df.sparkSession.createDataFrame(rows, "seq int, value string, first_pos long")


def concat_files(spark, paths: Sequence[str]) -> DataFrame:
    """UNION ALL of Parquet files or folders that share one schema."""
    return spark.read.parquet(*paths)


def preview(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def snapshot(df: DataFrame, key: str, n: int = 100, method: str = "head", seed: int = 42) -> DataFrame:
    """``n`` rows: the first by key (``head``) or a seeded sample (``sample``)."""
    if method == "head":
        return df.orderBy(F.col(key)).limit(n)
    from credere.operators.sampling import sample

    return sample(df, key, n, seed)
