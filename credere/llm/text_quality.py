"""Quality rules for texts: word statistics, and how well a public vocabulary fits the text.

Ordinary prose of a language has a steady number of characters per token and a steady spread of
tokens; markup, encoded data and repeated filler have not. The accepted band of each measure is
taken from the documents of the same language, so that languages a vocabulary knows less are not
rejected for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.llm.storage import written
from credere.llm.text_arrays import WHITE, mixed, ngram_hashes, span_hashes, text_slices, word_spans
from credere.llm.tokens import sentencepiece_encoder

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: The measures with a band, and the quartile range that each is taken to have at least.
LEAST_RANGE = {"chars_per_token": 0.04, "byte_share": 0.01, "token_entropy": 0.02}
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double"
)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _group_sizes(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the distinct (document, key) pairs: document and count; and the pair number of each row."""
    _, first, which, count = np.unique(mixed(keys + documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True, return_counts=True)
    return documents[first], count, which


def measure_texts(raw: np.ndarray, offsets: np.ndarray, vocabulary: bytes) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    n = len(offsets) - 1
    starts, ends, documents = word_spans(raw, offsets)
    n_words = np.bincount(documents, minlength=n)
    word_chars = _sums(~WHITE[raw] & ((raw & 0xC0) != 0x80), offsets)

    breaks = np.flatnonzero(raw == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < len(raw)], breaks + 1]))
    line_starts = line_starts[line_starts < len(raw)]
    line_ends = np.append(line_starts[1:], len(raw))
    line_ends = line_ends - (raw[line_ends - 1] == 10)
    has_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_documents = np.searchsorted(offsets, line_starts, side="right") - 1
    distinct, _, _ = _group_sizes(span_hashes(raw, line_starts, line_ends), line_documents)
    n_dup_lines = np.bincount(line_documents, minlength=n) - np.bincount(distinct, minlength=n)

    windows, window_documents = ngram_hashes(span_hashes(raw, starts, ends), documents, 3)
    _, count, which = _group_sizes(windows, window_documents)
    at = np.flatnonzero(documents[:-2] == documents[2:]) if len(documents) > 2 else np.zeros(0, np.int64)
    at = at[count[which] > 1]
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[at + k] = True
    n_repeat_words = np.bincount(documents[repeated], minlength=n)

    words, is_byte = sentencepiece_encoder(vocabulary)
    ids, owner = words(raw, offsets)
    tokens = np.bincount(owner, minlength=n)
    known = np.maximum(tokens, 1)
    pairs, counts = np.unique(owner * len(is_byte) + ids, return_counts=True)
    spread = np.log2(known) - np.bincount(pairs // len(is_byte), counts * np.log2(counts), minlength=n) / known
    byte_share = np.bincount(owner[is_byte[ids]], minlength=n) / known
    # Entropy as a share of the most that a text of that many tokens can have.
    return [n_words, word_chars, _sums(SYMBOLS[raw], offsets), n_dup_lines, n_repeat_words, word_chars / known, byte_share, spread / np.log2(known + 1)]


def text_measures(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``lang`` and the columns of ``MEASURES`` for each row of ``docs``."""
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                columns = [pa.array(c) for c in measure_texts(raw, offsets, vocabulary)]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *columns], names=["doc_id", "lang", *names])

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(measure, f"doc_id long, lang string, {MEASURES}")


def _bands(measured: DataFrame, width: float) -> DataFrame:
    """The accepted band of each measure by ``band_lang``; the NULL row spans those of all languages."""
    groups = measured.where(F.col("lang").isNotNull()).groupBy(F.col("lang").alias("band_lang"))
    quartiles = groups.agg(*[F.percentile_approx(k, [0.25, 0.75], 1000).alias(k) for k in LEAST_RANGE])
    limits, spans = [], []
    for kind, least in LEAST_RANGE.items():
        low, high = F.get(kind, F.lit(0)), F.get(kind, F.lit(1))
        margin = F.greatest(high - low, F.lit(least)) * width
        limits += [(low - margin).alias(f"{kind}_low"), (high + margin).alias(f"{kind}_high")]
        spans += [F.min(f"{kind}_low"), F.max(f"{kind}_high")]
    bands = quartiles.select("band_lang", *limits)
    return bands.union(bands.agg(*spans).select(F.lit(None).cast("string"), "*"))


def judge_texts(docs: DataFrame, vocabulary: bytes, width: float = 4.0, min_words: int = 50) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in repeated runs of
    three. Of the others, those are kept whose characters per token and token entropy lie within
    ``width`` quartile ranges of the quartiles of their language, and whose byte-fallback share is
    not above that band. ``vocabulary`` is the content of a SentencePiece model.

    A NULL or empty text has no words and fails. Rows without ``lang`` may lie in the band of any
    language; if no row has one, only the base rules count."""
    measured = written(text_measures(docs, vocabulary), "text-measures")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    measured = measured.withColumn("base_failed", failed)
    bands = _bands(measured.where(~failed), width)
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    inside = F.lit(True)
    for kind in LEAST_RANGE:
        above = F.col(kind) <= F.col(f"{kind}_high")
        inside = inside & (above if kind == "byte_share" else above & (F.col(kind) >= F.col(f"{kind}_low")))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).select(*measured.columns, "kept")
