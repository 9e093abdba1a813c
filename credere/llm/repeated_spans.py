"""Removal of word sequences that stand in an earlier document, through a De Bruijn graph of the corpus.

Each window of ``window`` words is an edge from its first words to its last ones. Only edges that
several documents may share enter the graph: a window goes by the smallest hash of the short word runs
in it, so equal windows go by equal keys, and windows whose key stands once in the corpus are unique.
An edge whose neighbours are the same wherever it stands has no branch on either side; such edges
join into one path, whose first edge stands for all of it. Every place has one number that grows along
the documents in order, so a path's smallest place is its source, and its later places are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credere.llm.mixing import running_total
from credere.llm.native_text import document_key
from credere.llm.storage import written
from credere.llm.text_arrays import ngram_hashes, span_hashes, text_slices, word_spans

#: Words in the runs that key a window.
KEY_WORDS = 4
#: Copies and paths that are broadcast at most, some 50 MB; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: The same for keys, which are one number each.
BROADCAST_KEYS = 4_000_000
#: Places whose edges one task joins into paths; a path that crosses the border becomes two.
CHUNK_PLACES = 1_000_000
KEY = ["document", "text_hash"]


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    size = 1
    while size * 2 <= span:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == span else np.minimum(values[: size - span], values[span - size :])


def _windows(raw: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Hash, key, text number and first word's number in its text of each window of one text."""
    starts, ends, texts = word_spans(raw, offsets)
    words = span_hashes(raw, starts, ends)
    edges, owner = ngram_hashes(words, texts, window)
    if not len(edges):
        return (owner,) * 4
    short = min(KEY_WORDS, window)
    runs, _ = ngram_hashes(words, np.zeros(len(words), np.int64), short)
    whole = np.flatnonzero(texts[: len(words) - window + 1] == texts[window - 1 :])
    first_words = np.searchsorted(texts, np.arange(len(offsets) - 1))
    return edges.view(np.int64), _least(runs, window - short + 1)[whole].view(np.int64), owner, whole - first_words[owner]


def _lists(values: np.ndarray, owner: np.ndarray, count: int) -> pa.ListArray:
    """The values of each of ``count`` owners, in order."""
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32), values)


def _shared_keys(texts: DataFrame, window: int) -> DataFrame:
    """Each text's window keys that stand more than once in the corpus, as ``keys``."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                _, keys, owner, _ = _windows(raw, offsets, window)
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), _lists(keys[new], owner[new], len(rows))], names=[*KEY, "keys"])

    keys = texts.mapInArrow(keyed, "document long, text_hash long, keys array<long>")
    keys = written(keys.withColumn("keys", F.array_distinct("keys")), "window-keys").select(*KEY, F.explode("keys").alias("key"))
    shared = written(keys.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    return keys.join(F.broadcast(shared) if shared.count() <= BROADCAST_KEYS else shared, "key").groupBy(*KEY).agg(F.collect_list("key").alias("keys"))


def _graph(texts: DataFrame, window: int) -> DataFrame:
    """Every edge of the graph wherever it stands: ``place``, ``base`` (its text's first place), ``edge`` and its neighbours.

    A neighbour is 0 at the end of a text and beside a window that is no edge."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                edges, keys, owner, start = _windows(raw, offsets, window)
                shared = np.isin(keys, rows.column(2).flatten().to_numpy())
                edges, owner, start = edges[shared], owner[shared], start[shared]
                new = np.ones(len(edges), bool)
                new[1:] = (np.diff(start) != 1) | (np.diff(owner) != 0)
                base = rows.column(0).to_numpy()[owner[new]]
                lists = _lists(edges, np.cumsum(new) - 1, int(new.sum()))
                yield pa.RecordBatch.from_arrays([pa.array(base), pa.array(base + start[new]), lists], names=["base", "first", "edges"])

    found = written(texts.select("base", "text", "keys").mapInArrow(stretches, "base long, first long, edges array<long>"), "edges")
    edges, none = F.col("edges"), F.array(F.lit(0).cast("long"))
    before = F.concat(none, F.slice(edges, 1, F.size(edges) - 1))
    after = F.concat(F.slice(edges, 2, F.size(edges)), none)
    steps = F.posexplode(F.arrays_zip(edges.alias("edge"), before.alias("before"), after.alias("after")))
    return found.select("base", "first", steps.alias("at", "e")).select("base", (F.col("first") + F.col("at")).alias("place"), "e.*")


def _paths(graph: DataFrame) -> DataFrame:
    """Unbranched paths of edges that several texts hold: ``edge`` (the first), ``source`` (its smallest place) and ``edges`` (their number)."""
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("before", "after") for f in (F.min, F.max)]
    edges = graph.groupBy("edge").agg(F.min("place").alias("source"), F.max("base").alias("last"), *ends)
    only = [F.when(F.col(f"min_{c}") == F.col(f"max_{c}"), F.col(f"min_{c}")).alias(c) for c in ("before", "after")]
    edges = edges.where("last > source").select("edge", "source", *only).withColumn("chunk", F.expr(f"source div {CHUNK_PLACES}"))
    along = Window.partitionBy("chunk").orderBy("source")
    joined = (F.lag("edge").over(along) == F.col("before")) & (F.lag("after").over(along) == F.col("edge"))
    heads = F.when(F.coalesce(joined, F.lit(False)), 0).otherwise(1)
    numbered = edges.withColumn("head", heads).withColumn("path", F.sum("head").over(along))
    return numbered.groupBy("chunk", "path").agg(F.min_by("edge", "source").alias("edge"), F.min("source").alias("source"), F.count("*").alias("edges")).drop("chunk", "path")


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` for each row of ``docs``.

    A word goes if a window of ``window`` words over it also starts in a document with a smaller
    ``doc_id``. Windows are those of the input and never cross documents; words are compared as they
    stand. ``kept`` holds the other words, joined by one space. A NULL text has no words. Rows without a
    ``doc_id`` come last. Different texts with one ``doc_id``, or without one, are documents of their own,
    in the order of their hashes; rows that share both id and text are one document. Columns other
    than ``doc_id`` and ``text`` are not used."""
    texts = docs.select(document_key(F.col("doc_id")).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("document", F.xxhash64("text").alias("text_hash"), "text")
    whole = texts.select(*KEY, F.octet_length("text").cast("long").alias("size"), F.xxhash64(F.lit(1), "text").alias("b"))
    whole = written(whole.distinct(), "text-hashes")
    firsts = whole.groupBy("text_hash", "b").agg(F.min("document").alias("document"))
    copies = written(whole.join(firsts, [*KEY, "b"], "left_anti").select(*KEY), "copies")
    # A text has fewer words than bytes, so sums of bytes leave room for a place for each word.
    ordered = whole.join(firsts, [*KEY, "b"], "left_semi").select(*KEY, F.lit(0).alias("all"), (F.col("size") + 1).alias("size"))
    ordered = written(ordered.repartitionByRange(*KEY).withColumn("part", F.spark_partition_id()), "ordered-texts")
    bases = written(running_total(ordered, "all", F.col("part"), KEY, "size", "base").select(*KEY, "base"), "bases")

    copied = copies.count()
    originals = texts.join(F.broadcast(copies) if copied <= BROADCAST_ROWS else copies, KEY, "left_anti")
    keys = _shared_keys(originals, window).join(bases, KEY)
    graph = _graph(originals.join(keys.hint("merge"), KEY), window)
    paths = written(_paths(graph), "paths")
    few = paths.count() <= BROADCAST_ROWS
    repeats = graph.select("edge", "place", "base").join(F.broadcast(paths) if few else paths, "edge").where("base > source")
    repeats = repeats.groupBy("base").agg(F.collect_set(F.struct((F.col("place") - F.col("base")).alias("start"), (F.col("edges") + window - 1).alias("words"))).alias("spans"))
    spans = repeats.join(bases, "base").select(*KEY, F.col("spans.start").alias("starts"), F.col("spans.words").alias("lengths"), F.lit(False).alias("copy"))
    nothing = F.array().cast("array<long>")
    spans = written(spans.union(copies.select(*KEY, nothing, nothing, F.lit(True))), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                starts, ends, owner = word_spans(raw, offsets)
                firsts = np.searchsorted(owner, np.arange(len(rows) + 1))
                n_words = np.diff(firsts)
                counts = rows.column(2).value_lengths().fill_null(0).to_numpy()
                first = rows.column(2).flatten().to_numpy() + np.repeat(firsts[:-1], counts)
                marks = np.bincount(first, minlength=len(starts) + 1) - np.bincount(first + rows.column(3).flatten().to_numpy(), minlength=len(starts) + 1)
                copy = rows.column(4).fill_null(False).to_numpy(zero_copy_only=False) & (n_words >= window)
                stays = (np.cumsum(marks)[:-1] == 0) & ~copy[owner]
                # Each word that stays with the byte after it, which becomes the space before the next one.
                sizes = ends[stays] - starts[stays] + 1
                upto = np.cumsum(sizes)
                body = np.append(raw, np.uint8(32))[np.repeat(starts[stays] - upto + sizes, sizes) + np.arange(sizes.sum())]
                body[upto - 1] = 32
                data, upto = body.tobytes(), np.append(0, upto)
                last = np.append(0, np.cumsum(stays))[firsts]
                kept = [data[upto[a] : max(upto[a], upto[b] - 1)].decode() for a, b in zip(last[:-1], last[1:], strict=True)]
                columns = [rows.column(0), pa.array(n_words), pa.array(n_words - np.diff(last)), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["document", "n_words", "n_removed", "kept"])

    out = texts.join(spans.hint("merge"), KEY, "left").select("document", "text", "starts", "lengths", "copy")
    out = out.mapInArrow(cut, "document long, n_words long, n_removed long, kept string")
    return out.select(F.nullif("document", F.lit(2**63 - 1)).alias("doc_id"), "n_words", "n_removed", "kept")
