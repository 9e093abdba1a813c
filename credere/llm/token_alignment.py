"""Alignment of two tokenizers over a corpus, with counts of the token pairs that end together.

Both tokenizers split a text at the same places between words, so each distinct stretch of text is
aligned once and its result used wherever it stands. Counting is external: a worker sorts the pairs of
a bounded stretch of documents into a run, cut by the second tokenizer's id into parts and compressed.
Runs of one part are merged through a heap, in order of that id, which yields each pair's count and each
id's highest count; both stream back to the runs, and from there to the documents. A run holds a pair
once however often it occurs, so no frequent pair gathers in one task.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain, compress, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.llm.storage import written
from credere.llm.text_arrays import span_hashes, text_slices

#: Stretches of text that a worker remembers.
REMEMBERED = 300_000
#: Links after which a run is sorted and written.
RUN_LINKS = 3_000_000
#: Parts that the ids of the second tokenizer are dealt to; a pair's number starts with its part.
PARTS = 128
PART_BIT = 56
#: Runs that one task merges; more take several passes.
FAN_IN = 256

RUNS = "run long, part int, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, pairs binary, counts binary"
SEGMENT_SQL = "run long, part int, pairs binary, counts binary"
SEGMENT = pa.schema([("run", pa.int64()), ("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())])
SETTLED = "run long, part int, pairs binary, totals binary, best binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def stretches(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of the stretches between single spaces that both tokenizers split at.

    A space counts if a character other than white space stands on each side. Characters whose first
    byte is that of some white space outside ASCII don't count, which only makes stretches longer."""
    padded = np.concatenate([np.zeros(3, np.uint8), raw, np.zeros(1, np.uint8)])
    maybe_white = np.isin(padded, [0xC2, 0xE1, 0xE2, 0xE3])
    at = np.flatnonzero(raw == 32) + 3
    plain = (padded[at - 1] > 32) & ~((padded[at - 1] >= 128) & (maybe_white[at - 2] | maybe_white[at - 3]))
    at = at[plain & (padded[at + 1] > 32) & ~maybe_white[at + 1]] - 3
    at = at[~np.isin(at, offsets[:-1]) & ~np.isin(at + 1, offsets[1:])]
    full = np.flatnonzero(np.diff(offsets) > 0)
    starts, ends = np.sort(np.concatenate([offsets[full], at + 1])), np.sort(np.concatenate([at, offsets[full + 1]]))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


class Aligner:
    """Aligns stretches of text and remembers the results.

    A result is the number of ids of each tokenizer, the groups as text, and the linked pairs as 64-bit
    numbers: part, second tokenizer's id, first one's id. It is None where a tokenizer's ids do
    not spell the stretch."""

    def __init__(self, vocabulary_a: bytes, vocabulary_b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_str(vocabulary_a.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabulary_b)
        # The byte-level alphabet: printable Latin-1 characters stand for their own byte, others follow from 256 on.
        own = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        byte_of = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}
        tokens = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size(with_added_tokens=False))]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [bytes(byte_of[c] for c in t) if set(t) <= byte_of.keys() else b"" for t in tokens]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.known: dict[int, tuple | None] = {}

    def align(self, texts: list[str]) -> list[tuple | None]:
        """The result of each text. All of them are laid end to end, so that common ends are found at once."""
        found_a = [x.ids for x in self.a.encode_batch([f" {t}" for t in texts], add_special_tokens=False)]
        found_b = self.b.encode(texts, num_threads=1)
        spelled = [
            b"".join([self.bytes_a[i] for i in a]) == f" {t}".encode() == b"".join([self.bytes_b[i] for i in b])
            for t, a, b in zip(texts, found_a, found_b, strict=True)
        ]
        good_a, good_b = list(compress(found_a, spelled)), list(compress(found_b, spelled))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (good_a, good_b))
        _, at_a, at_b = np.intersect1d(np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b]), True, True)
        last_a, last_b = ids_a[at_a], ids_b[at_b]
        pairs = (last_b % PARTS << PART_BIT | last_b << 32 | last_a).astype(np.uint64).tobytes()
        names = [[",".join(x[i:j]) for i, j in pairwise([0, *(at + 1).tolist()])] for x, at in ((list(map(str, ids_a.tolist())), at_a), (list(map(str, ids_b.tolist())), at_b))]
        groups = [f"{a}|{b}" for a, b in zip(*names, strict=True)]
        # A text ends where its last token does, which ends a group.
        upto = np.append(0, np.searchsorted(at_a, np.cumsum([len(a) for a in good_a], dtype=int) - 1) + 1).tolist()
        results = ((len(a), len(b), ";".join(groups[i:j]), pairs[8 * i : 8 * j]) for a, b, (i, j) in zip(good_a, good_b, pairwise(upto), strict=True))
        return [next(results) if good else None for good in spelled]

    def __call__(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple | None]]:
        """The text number and result number of each stretch, and the results."""
        starts, ends, owner = stretches(raw, offsets)
        which, hashes = pd.factorize(span_hashes(raw, starts, ends))
        first = np.zeros(len(hashes), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        keys, data = hashes.tolist(), raw.tobytes()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        texts = [data[starts[first[k]] : ends[first[k]]].decode() for k in new]
        if texts:
            self.known.update(zip([keys[k] for k in new], self.align(texts), strict=True))
        return owner, which, [self.known[h] for h in keys]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _unpacked(column: pa.ChunkedArray, kind: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(x.as_py()), kind) for x in column]


def _run(number: int, documents: list[tuple], links: list[np.ndarray]) -> pa.RecordBatch:
    """A run's rows: each document with the places of its pairs in the run's sorted list, and that list by parts."""
    pairs, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *links]), return_inverse=True)
    size = max(1, len(pairs))
    mine, times = np.unique(np.repeat(np.arange(len(links)) * size, [len(x) for x in links]) + place, return_counts=True)
    ends = np.searchsorted(mine, np.arange(len(links) + 1) * size)
    places, times = (mine % size).astype(np.uint32), times.astype(np.uint32)
    rows = [(number, None, *d, _packed(places[a:b]), _packed(times[a:b])) for d, a, b in zip(documents, ends[:-1], ends[1:], strict=True)]
    counts = np.bincount(place, minlength=len(pairs)).astype(np.uint64)
    parts, begins = np.unique(pairs >> np.uint64(PART_BIT), return_index=True)
    for part, a, b in zip(parts.tolist(), begins, np.append(begins[1:], len(pairs)), strict=True):
        rows.append((number, part, None, None, None, None, None, _packed(pairs[a:b]), _packed(counts[a:b])))
    names, kinds = zip(*(c.split() for c in RUNS.split(", ")), strict=True)
    kinds = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[k] for k in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=list(names))


def _aligned_runs(docs: DataFrame, vocabulary_a: bytes, vocabulary_b: bytes, run_links: int) -> DataFrame:
    """The rows of all runs; a document's rows have no ``part``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary_a, vocabulary_b)
        number, documents, links, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, "text"):
                owner, which, results = aligner(raw, offsets)
                wrong = np.zeros(len(rows), bool)
                wrong[owner[np.array([r is None for r in results], bool)[which]]] = True
                n_a, n_b, groups, pairs = zip(*(r or (0, 0, "", b"") for r in results), strict=True) if results else ((),) * 4
                table, sizes = np.frombuffer(b"".join(pairs), np.uint64), np.array([len(p) // 8 for p in pairs], np.int64)
                begins, lengths = np.cumsum(sizes) - sizes, sizes[which]
                stream = table[np.repeat(begins[which] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
                firsts = np.searchsorted(owner, np.arange(len(rows) + 1))
                upto = np.append(0, np.cumsum(lengths))[firsts]
                totals = [np.diff(np.append(0, np.cumsum(np.array(n, np.int64)[which]))[firsts]).tolist() for n in (n_a, n_b)]
                texts = [groups[k] for k in which.tolist()]
                for k, doc_id in enumerate(rows.column(0).to_pylist()):
                    if wrong[k] or firsts[k] == firsts[k + 1]:
                        documents.append((doc_id, 0, 0, 0, ""))
                        links.append(stream[:0])
                        continue
                    digest = hashlib.sha256(";".join(texts[firsts[k] : firsts[k + 1]]).encode()).hexdigest()
                    documents.append((doc_id, totals[0][k], totals[1][k], int(upto[k + 1] - upto[k]), digest))
                    links.append(stream[upto[k] : upto[k + 1]])
                held += len(stream)
                if held >= run_links:
                    yield _run(number, documents, links)
                    number, documents, links, held = number + 1, [], [], 0
        if documents:
            yield _run(number, documents, links)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, RUNS)


def _merged(table: pa.Table) -> Iterator[tuple[list[tuple[int, int, int, int]], int]]:
    """Each pair's entries in the runs of ``table`` (pair, run number, place, count) and its total, in order of pairs."""
    runs = zip(_unpacked(table["pairs"]), _unpacked(table["counts"]), strict=True)
    entries = [zip(p.tolist(), repeat(n), range(len(p)), c.tolist(), strict=False) for n, (p, c) in enumerate(runs)]
    for _, same in groupby(heapq.merge(*entries), itemgetter(0)):
        same = list(same)
        yield same, sum(e[3] for e in same)


def _summed(key: tuple, table: pa.Table) -> pa.Table:
    """One run in place of several."""
    pairs, counts = zip(*((same[0][0], total) for same, total in _merged(table)), strict=True)
    columns = [[key[0].as_py()], [key[1].as_py()], *([_packed(np.array(x, np.uint64))] for x in (pairs, counts))]
    return pa.table(dict(zip(("run", "part", "pairs", "counts"), columns, strict=True)), SEGMENT)


def _settled(table: pa.Table) -> pa.Table:
    """The runs of ``table`` with the total of each pair, and whether it is the highest of the pair's second id."""
    totals = [np.zeros(len(p), np.uint64) for p in _unpacked(table["pairs"])]
    best = [np.zeros(len(t), bool) for t in totals]
    for _, of_id in groupby(_merged(table), lambda entry: entry[0][0][0] >> 32):
        of_id = list(of_id)
        highest = max(total for _, total in of_id)
        for same, total in of_id:
            for _, run, place, _ in same:
                totals[run][place], best[run][place] = total, total == highest
    return _with_totals(table, totals, best)


def _with_totals(table: pa.Table, totals: list[np.ndarray], best: list[np.ndarray]) -> pa.Table:
    packed = [pa.array([_packed(x) for x in values], pa.binary()) for values in (totals, best)]
    return pa.table([table["run"], table["part"], table["pairs"], *packed], names=["run", "part", "pairs", "totals", "best"])


def _handed_down(table: pa.Table, parent: pa.Table) -> pa.Table:
    """The runs of ``table`` with what is known of their pairs in the run that they were merged into."""
    (pairs,), (totals,), (best,) = _unpacked(parent["pairs"]), _unpacked(parent["totals"]), _unpacked(parent["best"], bool)
    places = [np.searchsorted(pairs, p) for p in _unpacked(table["pairs"])]
    return _with_totals(table, [totals[p] for p in places], [best[p] for p in places])


def _pair_totals(segments: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """``segments`` (``run``, ``part``, ``pairs``, ``counts``) with each pair's ``totals`` and ``best`` over all runs."""
    if runs <= fan_in:
        return segments.groupBy("part").applyInArrow(_settled, SETTLED)
    groups = runs // fan_in + 1
    into = F.pmod(F.xxhash64("run"), F.lit(groups))
    merged = written(segments.groupBy(into.alias("into"), "part").applyInArrow(_summed, SEGMENT_SQL), "merged-runs")
    above = written(_pair_totals(merged, groups, fan_in), "merged-totals")
    return segments.groupBy("part", into).cogroup(above.groupBy("part", "run")).applyInArrow(_handed_down, SETTLED)


def _contributions(documents: pa.Table, segments: pa.Table) -> pa.Table:
    """Each document of a run with the sums over its links."""
    segments = segments.sort_by("part")
    totals = np.concatenate([np.zeros(0, np.uint64), *_unpacked(segments["totals"])]).astype(np.int64)
    best = np.concatenate([np.zeros(0, bool), *_unpacked(segments["best"], bool)])
    sums = [(int(best[p] @ n), int(totals[p] @ n)) for p, n in zip(*(_unpacked(documents[c], np.uint32) for c in ("pairs", "counts")), strict=True)]
    n_best, count_sum = (pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1))
    columns = [documents[c] for c in ("doc_id", "n_a", "n_b", "n_links", "n_links")]
    return pa.table([*columns, n_best, count_sum, documents["groups_sha256"]], names=[c.split()[0] for c in RESULT.split(", ")])


def align_tokenizers(docs: DataFrame, vocabulary_a: bytes, vocabulary_b: bytes, fan_in: int = FAN_IN, run_links: int = RUN_LINKS) -> DataFrame:
    """How two tokenizers' ids of each text line up, and how usual the pairs are that they form.

    ``vocabulary_a`` is a byte-level file of the ``tokenizers`` library, ``vocabulary_b`` a SentencePiece
    model that puts a space before a text; the first one gets that space too. Places where tokens of both
    end cut a text into groups; the two tokens that end there are linked. Over all documents, a pair counts
    as often as it is linked. Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair has the highest count of all pairs of its second token, ties
    included), ``count_sum`` (the links' counts added up) and ``groups_sha256``, a hash of the groups as
    ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL or empty, or that a tokenizer's ids do not spell exactly, has no tokens: zeros and
    an empty hash. Repeated rows and rows without ``doc_id`` are documents of their own. Columns other than
    ``doc_id`` and ``text`` are not used."""
    runs = written(_aligned_runs(docs, vocabulary_a, vocabulary_b, run_links), "token-runs")
    documents = runs.where("part IS NULL")
    segments = runs.where("part IS NOT NULL").select("run", "part", "pairs", "counts")
    totals = written(_pair_totals(segments, documents.select("run").distinct().count(), fan_in).drop("pairs"), "pair-totals")
    return documents.groupBy("run").cogroup(totals.groupBy("run")).applyInArrow(_contributions, RESULT)
