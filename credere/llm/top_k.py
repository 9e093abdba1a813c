"""Exact top-k search by inner product, through histograms of all scores.

Every score is computed in each round. A round counts the scores of each query in equal bins of the
range that still holds its k-th highest value, and the bin where the count reaches k is the next
range. Once that range is a single value, a last round returns the scores above it and, of those
equal to it, the ones with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.llm.storage import written

#: Queries, and vectors, of one block. A task holds one block of each at a time, some 20 MB.
BLOCK = 16_384
#: Blocks of at least ``SMALL_BLOCK`` vectors that a small table is cut into, so that all cores have work.
SMALL_BLOCK, SMALL_BLOCKS = 1024, 32
#: Equal parts of the range in each round; a power of two, so that dividing by their width is exact.
BINS = 4096
#: Scores computed at once.
SCORES = 1 << 20


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x).

    Rows without id, or whose vector is NULL or has a NULL, NaN or infinite component, are left out. So are
    vectors of another length than most have (the greater length among equally frequent ones), and empty ones."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).where(F.size("embedding") > 0)
    lengths = sound.groupBy(F.size("embedding").alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).first()
    sound = sound.where(F.size("embedding") == F.lit(lengths[0]))
    return sound.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).astype(float)


def _scored(queries: DataFrame, vectors: DataFrame, blocks: tuple[int, int], work: Callable, schema: str) -> DataFrame:
    """``work`` on the scores of every block of queries with every block of vectors.

    Each pair of blocks is a group of its own. ``work`` gets some queries' ids, ``low`` and ``need``, all ids of
    the vectors in order, the scores, and which of them are between different ids."""
    cell = ["q_block", "v_block"]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in blocks]
    each = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    queries = queries.withColumn("q_block", own[0]).withColumn("v_block", each[1])
    vectors = vectors.withColumn("v_block", own[1]).withColumn("q_block", each[0])
    names = [c.split()[0] for c in schema.split(", ")]

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * len(names)]
        if len(some) and len(others):
            others = others.sort_by("vec_id")
            ids, right, left = others["vec_id"].to_numpy(), _matrix(others).T, _matrix(some)
            columns = [some[c].to_numpy() for c in ("vec_id", "low", "need")]
            size = max(1, SCORES // len(ids))
            for at in range(0, len(some), size):
                query_ids, low, need = (c[at : at + size] for c in columns)
                found.append(work(query_ids, low[:, None], need[:, None], ids, left[at : at + size] @ right, query_ids[:, None] != ids))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return queries.groupBy(*cell).cogroup(vectors.groupBy(*cell)).applyInArrow(run, schema)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest scores.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers, one length). Rows that ``is_query`` names
    are the queries; each is scored against all rows but those of its own id. Ties go to the smaller
    id. With fewer than ``k`` other rows, all are returned. A repeated id counts as one row. At most about
    ``block`` queries and as many vectors are in a task's memory at once."""
    vectors = written(vectors.dropDuplicates(["vec_id"]), "vectors")
    queries = vectors.where(is_query)
    largest = F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x))
    rows, bound = vectors.agg(F.count("*"), F.coalesce(largest, F.lit(0))).first()
    blocks = queries.count() // block + 1, max(rows // block, min(rows // SMALL_BLOCK, SMALL_BLOCKS)) + 1

    # By Cauchy and Schwarz, no score lies outside -bound to bound. ``need`` is the rank still sought
    # from ``low`` to ``low + width``; with fewer than k other rows it is the lowest rank there is.
    width = 1
    while width < 2 * bound + 1:
        width *= BINS
    low, need = F.lit(-bound).cast("long"), F.lit(min(k, max(rows - 1, 0))).cast("long")
    state = queries.withColumns({"low": low, "need": need})
    while width > 1 and rows > 1:
        step = width // BINS

        def count(query_ids, low, need, ids, scores, other, step=step, width=width):
            below = np.where(other & (scores < low + width), scores, -np.inf)
            # Bins below this block's own k-th score cannot hold the k-th of all.
            place = max(0, len(ids) - need.max())
            least = np.partition(below, place, axis=1)[:, place, None]
            row, to = np.nonzero(below >= np.maximum(low, low + np.floor((least - low) / step) * step))
            bins = ((scores[row, to] - low[row, 0]) / step).astype(np.int64)
            key, n = np.unique(row * BINS + bins, return_counts=True)
            return query_ids[key // BINS], key % BINS, n

        counts = _scored(state, vectors, blocks, count, "vec_id long, bin long, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        bins = counts.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("bin", "n")), asc=False).alias("bins"))
        higher = F.aggregate(
            "bins",
            F.struct(F.lit(0).cast("long").alias("higher"), F.lit(-1).cast("long").alias("bin")),
            lambda a, x: F.when(a["bin"] >= 0, a)
            .when(a["higher"] + x["n"] >= F.col("need"), F.struct(a["higher"].alias("higher"), x["bin"].alias("bin")))
            .otherwise(F.struct((a["higher"] + x["n"]).alias("higher"), a["bin"].alias("bin"))),
        )
        state = state.join(bins, "vec_id").withColumn("found", higher)
        state = state.select(
            "vec_id", "vector", (F.col("low") + F.col("found.bin") * step).alias("low"), (F.col("need") - F.col("found.higher")).alias("need")
        )
        state = written(state, "score-ranges")
        width = step

    def select(query_ids, low, need, ids, scores, other):
        ties = other & (scores == low)
        ties &= ties.cumsum(1) <= need
        at, to = np.nonzero(ties | (other & (scores > low)))
        return query_ids[at], ids[to], scores[at, to].astype(np.int64)

    found = _scored(state, vectors, blocks, select, "query_id long, vec_id long, score long")
    best = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("best"))
    ranked = best.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
