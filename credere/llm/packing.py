"""Packing of tokenized documents into training sequences: concatenate, then cut.

The first pass tokenizes each partition once and writes the ids with their offset in the partition.
Sums over the partitions' totals turn these into offsets in one long stream, which the second pass
cuts at multiples of the sequence length. A document that crosses a cut gives a piece on each side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credere.llm.storage import written
from credere.llm.text_arrays import text_slices
from credere.llm.tokens import json_encoder

TOKENIZED = "part long, doc_id long, part_start long, doc_tokens long, ids binary"


def tokenize(docs: DataFrame, vocabulary: bytes, end_id: int) -> DataFrame:
    """Each document's ids as little-endian 32-bit numbers, ``end_id`` last, with its offset in the partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        words = json_encoder(vocabulary)
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                ids, documents = words(raw, offsets)
                sizes = np.bincount(documents, minlength=len(rows)) + 1
                ends = np.cumsum(sizes)
                stream = np.full(ends[-1], end_id, "<u4")
                stream[np.delete(np.arange(ends[-1]), ends - 1)] = ids
                blobs = [x.tobytes() for x in np.split(stream, ends[:-1])]
                columns = [np.full(len(rows), part), rows.column(0), at + ends - sizes, sizes, pa.array(blobs, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=[c.split()[0] for c in TOKENIZED.split(", ")])
                at += int(ends[-1])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKENIZED)


def pack_sequences(docs: DataFrame, vocabulary: bytes, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` ids; only the last sequence may be shorter.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. ``vocabulary`` is the content of a
    ``tokenizers`` file. An empty or NULL text is the end id alone. Rows that share a ``doc_id``, or
    have none, are documents of their own; columns other than ``doc_id`` and ``text`` are not used."""
    tokenized = written(tokenize(docs, vocabulary, end_id), "tokens")
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    # One row for each task of the first pass, so the broadcast is bounded by the number of tasks.
    stream = tokenized.join(F.broadcast(starts), "part").withColumn("begin", F.col("before") + F.col("part_start"))
    stream = stream.withColumn("sequence_id", F.explode(F.expr(f"sequence(begin div {length}, (begin + doc_tokens - 1) div {length})")))
    first = F.greatest("begin", F.col("sequence_id") * length)
    last = F.least(F.col("begin") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    pieces = stream.withColumns({"first": first, "length": last - first})
    start = F.col("first") - F.col("begin")
    ids = F.substring("ids", (start * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    offset = F.col("first") - F.col("sequence_id") * length
    return pieces.select("doc_id", start.alias("start"), "length", ids.alias("ids"), "doc_tokens", "sequence_id", offset.alias("offset"))
