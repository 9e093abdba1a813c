"""Removal of passages that stand earlier in the corpus, by run-length indexes of repeated text.

Every window of ``width`` bytes is keyed by the smallest hash of the short strings in it, so equal
windows have equal keys, and neighbouring windows mostly share theirs. Runs of windows whose key
occurs once in the corpus are unique. The text under the others is dealt out by key, and an index is
built of each bucket: its Burrows-Wheeler transform, compressed to runs. Match lengths are measured
at the ends of runs only; between them, streaming along the text, they fall by one with each byte.
Stretches of the suffix order with matches of ``width`` bytes or more are occurrences of one string,
of which only the first in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credere.llm.native_text import document_key
from credere.llm.storage import written
from credere.llm.text_arrays import span_hashes, text_slices

GRAM = 24
#: Windows of one key are cut into pieces of at most so many.
PIECE_WINDOWS = 128
#: Pieces that one index covers, about 2 MB of text.
BUCKET_PIECES = 12_000
#: Up to this many document ids are broadcast to leave out copies; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``span`` neighbouring values."""
    size = 1
    while size * 2 <= span:
        values, size = pick(values[:-size], values[size:]), size * 2
    return values if size == span else pick(values[: size - span], values[span - size :])


def keyed_windows(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key, within a text: key, start, number of windows, and
    whether the key's string stands in the run more than once, so that the run may repeat itself."""
    marks = np.zeros(len(raw) + 1, np.int64)
    long_ = np.diff(offsets) >= width
    np.add.at(marks, offsets[:-1][long_], 1)
    np.add.at(marks, offsets[1:][long_] - width + 1, -1)
    whole = np.cumsum(marks)[: max(0, len(raw) - width + 1)] > 0
    starts = np.flatnonzero(whole)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, whole[:0]
    at, span = np.arange(len(raw) - GRAM + 1), width - GRAM + 1
    grams = span_hashes(raw, at, at + GRAM)
    least = _sliding(np.minimum, grams, span) * whole
    # Strings that are the smallest of a window; in one run, no other such string stands between two equal ones.
    pad = np.zeros(span - 1, np.uint64)
    smallest = np.flatnonzero(_sliding(np.maximum, np.concatenate([pad, least, pad]), span) == grams)
    near = (grams[smallest[1:]] == grams[smallest[:-1]]) & (np.diff(smallest) <= span)
    twice = np.unique(grams[smallest[1:][near]])

    first = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (least[starts[1:]] != least[starts[:-1]])]))
    sizes = np.diff(np.append(first, len(starts)))
    pieces = -(-sizes // PIECE_WINDOWS)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    keys = np.repeat(least[starts[first]], pieces)
    begin = np.repeat(starts[first], pieces) + number * PIECE_WINDOWS
    return keys, begin, np.minimum(np.repeat(sizes, pieces) - number * PIECE_WINDOWS, PIECE_WINDOWS), np.isin(keys, twice)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order, by doubling the compared length.

    The first comparison takes as many symbols as fit into 63 bits. A suffix's rank is the number of
    smaller ones; later rounds only sort suffixes that still share theirs."""
    bits = int(text.max()).bit_length() + 1
    step = max(1, 63 // bits)
    padded = np.concatenate([text, np.zeros(step, np.int64)])
    key = np.zeros(len(text), np.int64)
    for k in range(step):
        key = (key << bits) | padded[k : k + len(text)]
    rank, live = np.zeros(len(text) + 1, np.int64), np.arange(len(text))
    rank[-1] = -1
    while len(live):
        order = np.argsort(key)
        live, key = live[order], key[order]
        old = rank[live]
        place = np.arange(len(live))
        new_old = np.concatenate([[True], old[1:] != old[:-1]])
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.maximum.accumulate(np.where(new_old, place, 0))
        rank[live] = old + np.maximum.accumulate(np.where(new_key, place, 0)) - group
        shared = ~new_key | ~np.append(new_key[1:], True)
        live = live[shared]
        key = rank[live] * (len(text) + 1) + rank[np.minimum(live + step, len(text))] + 1
        step *= 2
    order = np.empty(len(text), np.int64)
    order[rank[:-1]] = np.arange(len(text))
    return order


def match_lengths(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in order, how far it agrees with the one before it.

    The byte before each suffix, in suffix order, is the Burrows-Wheeler transform. Inside one of its runs
    a suffix and the one before it extend an earlier match, so bytes are compared only at run ends."""
    before = text[order - 1]
    ends = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
    at, other = order[ends[1:]], order[ends[1:] - 1]
    length, live = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(live):
        a, b = at[live] + length[live], other[live] + length[live]
        inside = np.maximum(a, b) < len(text)
        live, a, b = live[inside], a[inside], b[inside]
        live = live[text[a] == text[b]]
        length[live] += 1
    reach = np.zeros(len(text), np.int64)
    reach[at] = at + length
    reach = np.maximum.accumulate(reach)
    return np.maximum(reach - np.arange(len(text)), 0)[order]


def _repeats(table: pa.Table, width: int) -> pa.Table:
    """``document``, ``text_hash``, ``start`` and ``end`` of bytes covered by windows that also start earlier in the bucket."""
    table = table.sort_by([("document", "ascending"), ("text_hash", "ascending"), ("start", "ascending")])
    bodies = [x.as_py() for x in table["body"].combine_chunks()]
    documents, hashes, starts = (table[c].to_numpy() for c in ("document", "text_hash", "start"))
    sizes = np.array([len(b) + 1 for b in bodies])
    ends = np.cumsum(sizes)
    # A separator of its own ends each piece, so that no match runs from one piece into the next.
    text = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8).astype(np.int64)
    text[ends - 1] = 256 + np.arange(len(bodies))
    order = suffix_order(text)
    same = match_lengths(text, order) >= width
    group = np.cumsum(~same) - 1
    least = np.minimum.reduceat(order, np.flatnonzero(~same))
    again = np.sort(order[order != least[group]])
    piece = np.searchsorted(ends, again, side="right")
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(again)), bool), (np.diff(again) != 1) | (np.diff(piece) != 0)]))
    last = np.append(first[1:], len(again))[: len(first)] - 1
    piece = piece[first]
    begin = starts[piece] + again[first] - (ends - sizes)[piece]
    end = begin + again[last] - again[first] + width
    return pa.table({"document": documents[piece], "text_hash": hashes[piece], "start": begin, "end": end})


def _without(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of stretches that the spans cover."""
    marks = np.zeros(len(raw) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends, -1)
    gone = np.cumsum(marks[:-1]) > 0
    return raw[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def remove_repeated_passages(docs: DataFrame, width: int = 100, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) for each row of ``docs``.

    A byte goes if a string of ``width`` bytes over it also starts earlier: in a smaller ``doc_id``, or
    before it in the same document. Strings are those of the input, in UTF-8, and never cross documents.
    A cut may fall inside a character, so ``kept`` is binary. A NULL text is empty. Rows without a
    ``doc_id`` come last. Different texts with one ``doc_id``, or without one, are documents of their own,
    in the order of their hashes; rows that share both id and text are one document."""
    key = ["document", "text_hash"]
    texts = docs.select(document_key(F.col("doc_id")).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("document", F.xxhash64("text").alias("text_hash"), "text")
    whole = texts.select(*key, F.octet_length("text").alias("n_bytes"), F.xxhash64(F.lit(1), "text").alias("b"))
    whole = written(whole.distinct(), "text-hashes")
    firsts = whole.groupBy("text_hash", "b").agg(F.min("document").alias("document"), F.count("*").alias("copies"))
    copies = whole.join(firsts.where("copies > 1").drop("copies"), ["text_hash", "b"], "left_semi")
    copies = copies.join(firsts, [*key, "b"], "left_anti").where(F.col("n_bytes") >= width)
    copies = written(copies.select(*key, F.lit(0).cast("long").alias("start"), F.col("n_bytes").cast("long").alias("end")), "copies")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                keys, starts, sizes, twice = keyed_windows(raw, offsets, width)
                owner = np.searchsorted(offsets, starts, side="right") - 1
                hashes = rows.column(0).to_numpy()[owner]
                columns = [keys.view(np.int64), hashes, (starts - offsets[owner]) * 256 + sizes, twice]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "text_hash", "place", "twice"])

    copied = copies.select(*key)
    originals = texts.join(F.broadcast(copied) if copied.count() <= BROADCAST_IDS else copied, key, "left_anti")
    # ``place`` holds the start and, in its last 8 bits, the number of windows, which keeps the shuffled rows short.
    runs = originals.select("text_hash", "text").mapInArrow(windows, "key long, text_hash long, place long, twice boolean")
    runs = written(runs, "window-runs")
    # Counted beside the runs themselves, so that they are shuffled by key once.
    stands = F.sum(F.when(F.col("twice"), 2).otherwise(1)).over(Window.partitionBy("key"))
    repeated = runs.withColumn("n", stands).where("n > 1").groupBy("text_hash").agg(F.collect_set(F.struct("place", "key")).alias("runs"))
    bodies = originals.join(repeated, "text_hash").select(*key, F.col("text").cast("binary").alias("text"), F.explode("runs").alias("r"))
    start, count = F.expr("CAST(r.place div 256 AS INT)"), F.expr("CAST(r.place % 256 AS INT)")
    bodies = bodies.select(*key, start.cast("long").alias("start"), "r.key", F.substring("text", start + 1, count + (width - 1)).alias("body"))
    bodies = written(bodies, "repeated-text")

    # Equal pieces are indexed once; the later ones go whole.
    place = [*key, "start"]
    distinct = written(bodies.groupBy("key", "body").agg(F.min(F.struct(*place)).alias("p")).select("key", "p.*", "body"), "distinct-pieces")
    later = bodies.join(distinct.select(*place), place, "left_anti")
    later = later.select(*place, (F.col("start") + F.octet_length("body")).alias("end"))
    buckets = distinct.count() // bucket_pieces + 1
    spans = distinct.groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets))).applyInArrow(lambda t: _repeats(t, width), "document long, text_hash long, start long, end long")
    spans = spans.union(later).union(copies).groupBy(*key).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = batch.column(2), batch.column(3)
            for at, (rows, raw, offsets) in enumerate(text_slices(batch, "text", 1)):
                gone = [np.array(c[at].as_py() or [], np.int64) for c in (starts, ends)]
                kept, n = _without(raw, *gone)
                values = [len(raw), len(raw) - len(kept), n]
                yield pa.RecordBatch.from_arrays([rows.column(0), *[pa.array([v]) for v in values], pa.array([kept], pa.binary())], names=["document", "n_bytes", "n_removed", "n_spans", "kept"])

    out = texts.join(spans, key, "left").select("document", "text", "starts", "ends")
    out = out.mapInArrow(cut, "document long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.nullif("document", F.lit(2**63 - 1)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
