"""Removal of lines that an earlier document already holds.

The index of known lines is a set of sorted runs of 128-bit line hashes, each with the document
that owns the line. Documents arrive in batches: a batch's line hashes are anti-joined with the
runs, and what is new becomes a run of its own. When a level holds ``fanout`` runs, they are
merged into one run of the next level, so a lookup meets few runs however many batches came.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.llm.native_text import WHITE_SPACE, ascii_lower, document_key
from credere.llm.storage import written

HASH = ["line_a", "line_b"]


class LineRuns:
    """Levels of sorted runs with columns ``line_a``, ``line_b`` (hash) and ``owner``."""

    def __init__(self, fanout: int = 2):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> DataFrame | None:
        """All known lines."""
        every = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, every) if every else None

    def add_batch(self, lines: DataFrame) -> None:
        """Add the lines of a batch (hash and ``document``) that no run holds yet.

        The smallest document of the batch that holds a new line owns it."""
        new = lines.groupBy(*HASH).agg(F.min("document").alias("owner"))
        known = self.runs()
        if known is not None:
            new = new.join(known, HASH, "left_anti")
        self._add_run(new, 0)

    def _add_run(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            merged = reduce(DataFrame.union, self.levels[level]).repartition(*HASH)
            self.levels[level] = []
            self._add_run(merged, level + 1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``, as slices between them."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    gaps = F.arrays_zip(before.alias("a"), after.alias("b"))
    return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["a"] + 2, g["b"] - g["a"] - 1)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` holds too.

    Lines are compared without white space at their ends and with A to Z in lower case; lines
    whose compared form has fewer than ``min_chars`` characters stay. A line repeated within the
    document that owns it stays as well. Adds ``n_lines`` (before) and ``n_dropped``, replacing
    columns of that name; ``text`` holds the remaining lines.

    A NULL text is one empty line. Rows without ``doc_id`` count as one last document, and rows
    that share a ``doc_id`` as one document; each row is still returned."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id")).alias("document"), text.alias("body"))
    keyed = keyed.withColumn("body_hash", F.xxhash64("body"))
    line = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    lines = (
        keyed.select("document", "body_hash", F.posexplode(F.split("body", "\n", -1)).alias("position", "line"))
        .select("document", "body_hash", "position", line.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("document", "body_hash", "position", F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), "line").alias("line_b"))
    )
    lines = written(lines, "lines")
    index = LineRuns()
    cuts = lines.approxQuantile("document", [k / batches for k in range(1, batches)], 0.01)
    # Cuts come as doubles, which round the key of rows without id up to 2^63; they go to the last batch.
    bounds = [None, *sorted({min(int(c), 2**63 - 2) for c in cuts}), None]
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        batch = lines if low is None else lines.where(F.col("document") > low)
        index.add_batch(batch if high is None else batch.where(F.col("document") <= high))
    owned = index.runs().withColumnRenamed("owner", "document")
    dropped = (
        lines.join(owned, [*HASH, "document"], "left_anti")
        .groupBy("document", "body_hash")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    split = keyed.join(dropped, ["document", "body_hash"], "left").withColumn("lines", F.split("body", "\n", -1))
    kept = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(F.array_join(_without(F.col("lines"), F.col("dropped")), "\n"))
    counts = split.select("row", kept.alias("kept"), F.size("lines").cast("long").alias("n"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("gone"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return counts.select(*others, F.col("kept").alias("text"), F.col("n").alias("n_lines"), F.col("gone").alias("n_dropped"))
