"""Mixing of sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by hash and laid end to end, and that stream is cut into
blocks of equal word counts. Multiples of the golden ratio, taken modulo one, spread over the
unit interval more evenly than random points; mapped through the sources' cumulative weights,
they say which source fills each slot of the mix, and so how many slots it gets. The r-th slot of a
source takes its r-th block, starting over after the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credere.llm.native_text import word_count
from credere.llm.storage import written

GOLDEN = 0.6180339887498949
#: Rows that one task orders at a time.
CHUNK_ROWS = 50_000


def running_total(df: DataFrame, group: str, chunk: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over the group's earlier rows, without one task per group.

    ``chunk`` must not decrease along ``order``. Chunks are summed first; a row's total is that of
    the earlier chunks plus that of the earlier rows of its own chunk."""
    df = df.withColumn("chunk", chunk)
    sums = df.groupBy(group, "chunk").agg(F.sum(value).alias("chunk_sum"))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "chunk", F.coalesce(F.sum("chunk_sum").over(before), F.lit(0)).alias("chunk_start"))
    inside = Window.partitionBy(group, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return own.join(sums, [group, "chunk"]).withColumn(name, F.col(name) + F.col("chunk_start")).drop("chunk", "chunk_start")


def source_targets(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """A row for each source: ``source_no``, ``source_size`` and ``target`` in words.

    Sources in code point order, NULL last, take ``weights`` in turn and share the size of all.
    No target exceeds ``max_epochs`` times its source's size; what is cut off goes to the others by
    weight. With sources ordered by limit over weight, that ends where the first source fits."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sizes = sizes.withColumn("source_no", F.row_number().over(every) - 1)
    sizes = sizes.withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
    sizes = sizes.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    earlier = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    sizes = sizes.withColumn("share", (total - earlier) / later)
    fits = F.col("share") * F.col("weight") <= F.col("limit")
    share = F.min_by(F.when(fits, F.col("share")), F.when(fits, F.struct(F.col("limit") / F.col("weight"), "source_no"))).over(Window.partitionBy())
    target = F.least(F.col("limit"), F.coalesce(share * F.col("weight"), F.col("limit")))
    return sizes.select("source", "source_no", "source_size", target.alias("target"))


def slot_sources(spark, sources: DataFrame, words: int, slots: int, n_sources: int) -> DataFrame:
    """``slot`` and ``source_no`` of the mix: golden-ratio points mapped through cumulative shares.

    ``sources`` has ``source_no`` and its ``words`` of all ``words``. The unit interval is cut into cells, so that each
    point is compared only with the few sources whose interval meets its cell."""
    cells = 4 * n_sources
    upto = F.sum("words").over(Window.orderBy("source_no"))
    spans = sources.where("words > 0").select("source_no", (upto / words).alias("high"), ((upto - F.col("words")) / words).alias("low"))
    first, last = F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))
    spans = spans.withColumn("cell", F.explode(F.sequence(first, last)))
    point = (F.col("slot") + 1) * F.lit(GOLDEN)
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point - F.floor(point))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    inside = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    return points.join(F.broadcast(spans) if n_sources <= CHUNK_ROWS else spans, "cell").where(inside).select("slot", "source_no")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, block_words: int = 32) -> DataFrame:
    """How much of each document a mix by source weight takes.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` (words), ``source_size``, ``target``, ``taken`` (the
    words that the mix takes from the document, counting repeats) and ``slots``, the places in the mix at which the
    document begins. The points decide how many slots a source gets, so its words come to its target but for a few
    blocks; slots after ``max_epochs`` rounds through a source stay empty. The same documents give the same mix,
    however they are partitioned. A NULL text has no words and is never taken; a NULL source is a source of its
    own, the last one."""
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    sized = written(sized, "sizes")
    targets = written(source_targets(sized, weights, max_epochs), "targets")
    plan = targets.where("source_size > 0").withColumn("words", F.round("target").cast("long"))
    plan = plan.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    words, n_sources = plan.agg(F.coalesce(F.sum("words"), F.lit(0)), F.count("*")).first()
    rows = sized.count()
    small = F.broadcast if n_sources <= CHUNK_ROWS else (lambda df: df)

    ranked = slot_sources(spark, plan, words, -(-words // block_words), max(1, n_sources)).withColumn("one", F.lit(1))
    ranked = running_total(ranked, "source_no", F.expr(f"slot div {CHUNK_ROWS}"), ["slot"], "one", "rank")
    taken = ranked.join(small(plan.select("source_no", "blocks")), "source_no").where(F.col("rank") < max_epochs * F.col("blocks"))
    taken = taken.groupBy("source_no", F.expr("rank % blocks").alias("block")).agg(F.sort_array(F.collect_list("slot")).alias("slots"))

    # Documents in the order of their hash, and the part of each block that they fill.
    named = sized.join(small(targets), sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    named = named.withColumn("shuffled", F.xxhash64(F.lit("mix"), "doc_id"))
    chunks = rows // CHUNK_ROWS + 1
    chunk = F.floor((F.shiftright("shuffled", 32) + 2**31) * chunks / 2**32)
    named = running_total(named, "source_no", chunk, ["shuffled", "doc_id", "text_hash"], "size", "start")
    parts = named.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    low = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    high = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    parts = parts.select("source_no", "start", "block", low.alias("low"), high.alias("high")).join(taken, ["source_no", "block"])
    part = F.size("slots") * (F.col("high") - F.col("low"))
    first = F.when(F.col("block") == F.expr(f"start div {block_words}"), F.col("slots"))
    sums = parts.groupBy("source_no", "start").agg(F.sum(part).alias("taken"), F.flatten(F.collect_list(first)).alias("slots")).withColumn("has_words", F.lit(True))
    out = named.withColumn("has_words", F.col("size") > 0).join(sums, ["source_no", "start", "has_words"], "left")
    return out.select("doc_id", "source", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("slots", F.array().cast("array<long>")).alias("slots"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """``docs`` as the mix takes them, in its order: a row for each time, none for documents that it leaves out.

    A document of which the mix takes a part counts to the nearest whole number of times. Each time
    stands at the slot where the document begins, so its repeats lie apart and the sources alternate. Documents
    without words are left out."""
    key = [F.col("doc_id").alias("k1"), F.col("source").alias("k2"), F.col("text_hash").alias("k3")]
    mix = mix_sources(docs, weights, max_epochs).where("size > 0").groupBy(*key)
    mix = mix.agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"), F.flatten(F.collect_list("slots")).alias("slots"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("k1")) & F.col("source").eqNullSafe(F.col("k2")) & (F.col("text_hash") == F.col("k3"))
    copies = F.transform(F.sequence(F.lit(1), F.col("times")), lambda n: F.get("slots", n - 1))
    taken = rows.join(mix.where("times > 0"), same).select("row", F.explode(copies).alias("slot"))
    return taken.repartitionByRange("slot").sortWithinPartitions("slot").select("row.*")
