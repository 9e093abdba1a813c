"""Exact mining of hard negatives by inner product, through cover trees.

A further component brings all vectors to one length, so that rows near each other in a tree have
similar inner products with any anchor. Each level of a tree covers its rows by balls of half the radius of
the level above. An anchor's product with a centre, give or take the ball's radius times the anchor's length,
bounds its products with all rows of the ball. Balls are opened in order of the highest product that they
may hold; those that lie outside the wanted range, or below what is already found, stay closed. Every row is
the centre of a ball and is scored exactly when that ball is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.llm.storage import written

#: Rows of one tree, and anchors that go through it together.
TREE_ROWS = 4096
ANCHOR_BLOCK = 128
#: Blocks of anchors that one task holds beside a tree, some 50 MB.
BLOCKS_AT_ONCE = 512

TREE = "tree int, ids array<long>, labels array<long>, vectors array<long>, centres array<long>, radii array<double>, ends array<long>, again array<boolean>"
TREE_COLUMNS = [c.split()[0] for c in TREE.split(", ")]
FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "wish", "vec_id", "score")])
NONE = np.iinfo(np.int64).min


def whole_labelled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component x of ``embedding`` as floor(scale * x).

    Rows are left out that lack an id, a label or a vector, whose vector has a NULL, NaN or infinite
    component, or has another length than most. Of rows that share an id, the smallest one stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = sound.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    length = rows.agg(F.mode(F.size("row.vector"), True)).first()[0]
    return rows.where(F.size("row.vector") == F.lit(length)).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes in order of level: centre (a row), radius, end of the node's children, and whether its parent has the same centre.

    The children of all nodes follow each other from node 1 on."""
    squares = (vectors**2).sum(1)
    lift = np.sqrt(squares.max() - squares)
    apart = squares[:, None] + squares - 2 * vectors @ vectors.T + (lift[:, None] - lift) ** 2
    apart = np.sqrt(np.maximum(apart, 0))
    centres, again, below, radii, ends = [0], [False], [np.arange(1, len(vectors))], [], []
    for node in count():
        if node == len(centres):
            return np.array(centres), np.array(radii), np.array(ends), np.array(again)
        centre, rest = centres[node], below[node]
        radius = apart[centre, rest].max(initial=0)
        if radius > 0:
            near = apart[centre, rest] <= radius / 2
            if near.any():
                centres.append(centre), again.append(True), below.append(rest[near])
            rest = rest[~near]
        while len(rest):
            near = apart[rest[0], rest] <= radius / 2 if radius > 0 else np.arange(len(rest)) == 0
            near[0] = False
            centres.append(rest[0]), again.append(False), below.append(rest[near])
            near[0] = True
            rest = rest[~near]
        radii.append(radius), ends.append(len(centres))


def _planted(table: pa.Table) -> pa.Table:
    """The cover tree of a table's rows, in order of their ids."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks().flatten()
    nodes = cover_tree(vectors.to_numpy().reshape(len(table), -1).astype(float))
    columns = [table["vec_id"].combine_chunks(), table["label"].combine_chunks(), vectors, *map(pa.array, nodes)]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    return pa.table([table["tree"][:1], *lists], names=TREE_COLUMNS)


class Tree:
    """A stored tree, ready for search."""

    def __init__(self, row: pa.Table):
        self.ids, self.labels, vectors, self.centres, self.radii, self.ends, self.again = (
            row[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in TREE_COLUMNS[1:]
        )
        self.vectors = vectors.reshape(len(self.ids), -1).astype(float)
        self.begins = np.append(1, self.ends[:-1])

    def highest(self, anchors: np.ndarray, of: np.ndarray, own: np.ndarray, label: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple:
        """The request, row and score of each request's ``k`` highest scores from ``low`` to ``high``, ties to the smaller id.

        Request r wants rows for anchor ``of[r]`` that have ``label[r]``, or without ``same`` any other one, but not ``own[r]``."""
        size = len(self.ids)
        lengths = np.sqrt((anchors**2).sum(1))[of]
        # A score and a row's place in one number, so that equal scores fall to the smaller id.
        best = np.full((len(of), k), NONE)
        order, every = count(), np.arange(len(of))
        open_ = [(0.0, next(order), 0, 1, every, np.full(len(of), np.inf))]
        while open_:
            _, _, first, last, asks, most = heapq.heappop(open_)
            asks = asks[most >= best[asks, 0] // size]
            if not len(asks):
                continue
            rows = self.centres[first:last]
            scores = (anchors @ self.vectors[rows].T)[of[asks]]
            fits = ((self.labels[rows] == label[asks, None]) == same) & (self.ids[rows] != own[asks, None]) & ~self.again[first:last]
            fits &= (scores >= low[asks, None]) & (scores <= high[asks, None])
            keys = np.where(fits, scores.astype(np.int64) * size + (size - 1 - rows), NONE)
            best[asks] = np.sort(np.partition(np.concatenate([best[asks], keys], 1), -k, 1)[:, -k:], 1)
            bar = np.maximum(best[asks, 0] // size, low[asks])
            for node in first + np.flatnonzero(self.begins[first:last] < self.ends[first:last]):
                reach = lengths[asks] * self.radii[node] * (1 + 1e-9) + 0.5
                most, least = scores[:, node - first] + reach, scores[:, node - first] - reach
                may = (most >= bar) & (least <= high[asks])
                if may.any():
                    priority = -np.minimum(most, high[asks])[may].max()
                    heapq.heappush(open_, (priority, next(order), self.begins[node], self.ends[node], asks[may], most[may]))
        request, at = np.nonzero(best != NONE)
        found = best[request, at]
        return request, size - 1 - found % size, found // size


def _through_trees(trees: DataFrame, anchors: DataFrame, n_trees: int, n_anchors: int, same: bool, k: int) -> DataFrame:
    """``anchor_id``, ``wish``, ``vec_id`` and ``score``: the ``k`` highest of every tree for each wish of each anchor.

    A tree stays in place while blocks of anchors come to it; it is copied once for each ``BLOCKS_AT_ONCE`` blocks."""
    blocks = n_anchors // ANCHOR_BLOCK + 1
    turns = blocks // BLOCKS_AT_ONCE + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    packed = anchors.groupBy(block.alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "wishes")).alias("a"))
    packed = packed.select((F.col("block") % turns).alias("turn"), "a", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    stored = trees.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))

    def search(row: pa.Table, asked: pa.Table) -> pa.Table:
        return pa.Table.from_batches(found(row, asked), FOUND)

    def found(row: pa.Table, asked: pa.Table) -> Iterator[pa.RecordBatch]:
        tree = Tree(row) if len(row) and len(asked) else None
        for block in asked["a"].combine_chunks() if tree else []:
            ids, labels, vectors, wishes = block.values.flatten()
            of = np.repeat(np.arange(len(ids)), wishes.value_lengths())
            wish, low, high = (x.to_numpy() for x in wishes.flatten().flatten())
            ids, labels = ids.to_numpy(), labels.to_numpy()
            queries = vectors.flatten().to_numpy().reshape(len(ids), -1).astype(float)
            request, at, score = tree.highest(queries, of, ids[of], labels[of], low, high, same, k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[of[request]], wish[request], tree.ids[at], score)], schema=FOUND)

    return stored.groupBy("tree", "turn").cogroup(packed.groupBy("tree", "turn")).applyInArrow(search, "anchor_id long, wish long, vec_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each wish over all trees, with their rank."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")))
    best = found.groupBy("anchor_id", "wish").agg(F.slice(ordered, 1, k).alias("best"))
    return best.select("anchor_id", "wish", F.posexplode("best").alias("at", "hit")).select("anchor_id", "wish", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """For each anchor and each of its ``positives``, the ``negatives`` closest rows of another label in a range below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers, one length), as ``whole_labelled_vectors``
    gives them; scores are inner products. An anchor's positives are the rows of its label with the highest
    scores. A negative's score lies between ``low`` and ``high`` percent of the positive's, so a positive
    with a negative score has none. Ties go to the smaller id; if fewer rows qualify, all are
    returned. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``."""
    vectors = written(vectors.select("vec_id", "label", "vector"), "vectors")
    rows, n_anchors = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    n_trees = rows // tree_rows + 1
    tree = F.pmod(F.xxhash64("vec_id"), F.lit(n_trees)).cast("int")
    trees = written(vectors.withColumn("tree", tree).groupBy("tree").applyInArrow(_planted, TREE), "trees")
    anchors = vectors.where(is_anchor)
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("wish"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    first = _first(_through_trees(trees, anchors.withColumn("wishes", any_score), n_trees, n_anchors, True, positives), positives)
    first = written(first, "positives")
    # A positive's rank names the wish for its negatives.
    share = lambda percent: F.col("score") * percent / 100
    wish = F.struct(F.col("rank").cast("long").alias("wish"), F.ceil(share(low)).cast("double").alias("low"), F.floor(share(high)).cast("double").alias("high"))
    wishes = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(wish).alias("wishes"))
    found = _first(_through_trees(trees, anchors.join(wishes, "vec_id"), n_trees, n_anchors, False, negatives), negatives)
    wanted = first.select("anchor_id", F.col("rank").cast("long").alias("wish"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    out = found.join(wanted, ["anchor_id", "wish"])
    return out.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
