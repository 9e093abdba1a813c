"""Groups of near-duplicate documents, found through posting lists of MinHash coordinates.

A document's set of word n-grams is summarized by a signature of minima under many hash functions;
two sets agree in a coordinate with a probability equal to their similarity. Each document is posted
under its (coordinate, value) pairs, and pairs of documents that agree in enough coordinates are
compared on their full sets.

Three things keep the lists cheap. Two signatures that agree in ``t`` of ``k`` coordinates share one of
any ``k - t + 1`` of them, so a document is posted only under that many of its rarest pairs (prefix).
Documents with equal sets are one entry. And a list is first compared with its smallest member only;
once the links found so far are followed, pairs that are already in one group are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.llm.components import connected_components
from credere.llm.native_text import document_key
from credere.llm.storage import written
from credere.llm.text_arrays import LOWER, mixed, ngram_hashes, span_hashes, text_slices, word_spans

COORDINATES = 64
SKETCH_WORDS = 16
#: Up to this many document ids are broadcast to pick out texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**62, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "document long, n_shingles long, set_a long, set_b long, ones long, signature array<int>, bits array<long>"


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``n`` words; fewer words count as one run."""
    raw = LOWER[raw]
    starts, ends, documents = word_spans(raw, offsets)
    words = span_hashes(raw, starts, ends)
    shingles, owner = ngram_hashes(words, documents, n)
    cuts = np.searchsorted(owner, np.arange(len(offsets)))
    sets = [np.unique(shingles[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    first = np.searchsorted(documents, np.arange(len(offsets)))
    for k in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < n)):
        own = words[first[k] : first[k + 1]]
        sets[k] = ngram_hashes(own, np.zeros(len(own), np.int64), len(own))[0]
    return sets


def _sketches(sets: list[np.ndarray]) -> list[pa.Array]:
    """The columns of ``SKETCH`` after ``document``; empty sets have zeros."""
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    digests = np.zeros((2, len(sets)), np.uint64)
    signature = np.zeros((len(sets), COORDINATES), np.uint32)
    bits = np.zeros((len(sets), SKETCH_WORDS * 64), bool)
    if len(full):
        flat = np.concatenate(sets)
        begins = (np.cumsum(sizes) - sizes)[full]
        digests[0, full] = np.add.reduceat(flat, begins)
        digests[1, full] = np.bitwise_xor.reduceat(mixed(flat + np.uint64(1)), begins)
        for k in range(COORDINATES):
            values = (flat * _FACTORS[0, k]) >> np.uint64(32)
            signature[full, k] = np.minimum.reduceat((values * _FACTORS[1, k]).astype(np.uint32), begins)
        bits[np.repeat(np.arange(len(sets)), sizes), (flat % np.uint64(SKETCH_WORDS * 64)).astype(np.int64)] = True
    lists = [(signature.view(np.int32), COORDINATES), (np.packbits(bits, axis=1).view(np.int64), SKETCH_WORDS)]
    arrays = [pa.ListArray.from_arrays(np.arange(0, len(sets) * n + 1, n, dtype=np.int32), v.ravel()) for v, n in lists]
    return [pa.array(sizes), *[pa.array(d.view(np.int64)) for d in digests], pa.array(bits.sum(1)), *arrays]


def _with_sets(docs: DataFrame, n: int, schema: str, columns) -> DataFrame:
    """``document`` and what ``columns`` makes of the documents' shingle sets."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns(shingle_sets(raw, offsets, n))], names=names)

    return docs.select("document", "text").mapInArrow(run, schema)


def _postings(entries: DataFrame, matches: int) -> DataFrame:
    """``list`` (a hash of coordinate and value) and ``document``, under the rarest pairs that decide about ``matches`` matches.

    Pairs that only one document has need no list, but count as the rarest of the prefix."""
    all_ = entries.select("document", F.posexplode("signature").alias("coordinate", "value"))
    common = all_.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = all_.join(common, ["coordinate", "value"]).groupBy("document").agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("pairs"))
    # Of the prefix of k - t + 1 pairs, k - size(pairs) are unshared.
    prefix = F.slice("pairs", 1, F.greatest(F.size("pairs") - matches + 1, F.lit(0)))
    return shared.select("document", F.explode(prefix).alias("p")).select(F.xxhash64("p.coordinate", "p.value").alias("list"), "document")


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Whether the bit sketches allow the similarity: each bit that only one side has set stands for a shingle that the other lacks."""
    shared = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.bits")[k].bitwiseAND(F.col(f"{b}.bits")[k])) for k in range(SKETCH_WORDS)])
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    most = F.least(size_a - F.col(f"{a}.ones"), size_b - F.col(f"{b}.ones")) + shared
    return most * (100 + percent) >= (size_a + size_b) * percent


def _links(docs: DataFrame, entries: DataFrame, pairs: DataFrame, n: int, percent: int, matches: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with enough equal coordinates whose full sets are similar enough."""
    summary = entries.select("document", F.struct("n_shingles", "ones", "signature", "bits").alias("s"))
    both = pairs.join(summary.toDF("a", "x"), "a").join(summary.toDF("b", "y"), "b")
    equal = F.aggregate(F.zip_with("x.signature", "y.signature", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    likely = written(both.where(_may_reach("x", "y", percent) & (equal >= matches)).select("a", "b"), "likely-pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("document")).distinct()
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    texts = docs.join(needed, "document", "left_semi")

    def arrays(sets: list[np.ndarray]) -> list[pa.Array]:
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))]

    sets = _with_sets(texts, n, "document long, shingles array<long>", arrays)
    sets = written(sets.dropDuplicates(["document"]), "shingle-sets")
    both = likely.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * (100 + percent) >= (F.size("x") + F.size("y")) * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if their sets of ``n``-word shingles (A to Z in lower case) have at least
    ``percent`` percent of their union in common. ``component_id`` is the smallest ``doc_id`` that links
    lead to, and ``kept`` marks that document. A pair at the limit is missed with a probability of about
    one in a million, as its signatures may agree less than expected.

    A NULL or empty text has no shingles and no links. Rows that share a ``doc_id`` are one document and
    should have one text; rows without ``doc_id`` count as one last document, with NULL as its id."""
    share = percent / 100
    matches = max(1, math.floor(COORDINATES * share - 5 * math.sqrt(COORDINATES * share * (1 - share))))
    docs = docs.select(document_key(F.col("doc_id")).alias("document"), "text")
    sketches = written(_with_sets(docs, n, SKETCH, _sketches), "sketches")
    of_set = F.min_by(F.struct("document", "n_shingles", "ones", "signature", "bits"), "document").alias("s")
    entries = written(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(of_set).select("set_a", "set_b", "s.*"), "distinct-sets")
    lists = written(_postings(entries, matches), "postings")

    first = lists.groupBy("list").agg(F.min("document").alias("a"))
    pairs = lists.join(first, "list").where("document != a").select("a", F.col("document").alias("b")).distinct()
    links = written(_links(docs, entries, pairs, n, percent, matches), "links")
    groups = written(connected_components(links), "groups")

    # The other pairs of each list, but for those that are in one group by now.
    size = groups.groupBy("component").agg(F.count("*").alias("members"))
    groups = groups.join(size, "component").select(F.col("node").alias("document"), "component", "members")
    grouped = lists.join(groups, "document", "left").withColumns(
        {"component": F.coalesce("component", "document"), "members": F.coalesce("members", F.lit(1))}
    )
    main = grouped.groupBy("list").agg(
        F.max_by("component", F.struct("members", "component")).alias("main"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    open_ = grouped.join(main.where("low != high").drop("low", "high"), "list")
    open_ = open_.groupBy("document", "component").agg(F.collect_list(F.struct("list", "main")).alias("lists"))
    open_ = open_.join(entries.select("document", "n_shingles", "ones", "bits"), "document")
    open_ = written(open_.withColumn("at", F.explode("lists")).withColumn("lists", F.col("lists.list")), "open-lists")
    apart = F.col("x.component") != F.col("y.component")
    once = (F.col("y.component") == F.col("y.at.main")) | (F.col("x.document") < F.col("y.document"))
    first_common = F.array_min(F.array_intersect("x.lists", "y.lists")) == F.col("x.at.list")
    others = open_.where("component != at.main").alias("x").join(
        open_.alias("y"), (F.col("x.at.list") == F.col("y.at.list")) & apart & once & _may_reach("x", "y", percent) & first_common
    )
    pairs = others.select(F.least("x.document", "y.document").alias("a"), F.greatest("x.document", "y.document").alias("b")).distinct()
    more = _links(docs, entries, pairs, n, percent, matches)
    groups = connected_components(links.union(more)).toDF("document", "component")

    of_set = entries.join(groups, "document", "left").select("set_a", "set_b", F.coalesce("component", "document").alias("component"))
    out = sketches.drop("ones", "signature", "bits").join(of_set, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("document"))
    no_id = F.lit(2**63 - 1)
    return out.select(
        F.nullif("document", no_id).alias("doc_id"), "n_shingles", F.nullif(component, no_id).alias("component_id"), (component == F.col("document")).alias("kept")
    )
