"""Seeded samples, splits and folds with exact sizes.

Randomness is portable: rows are ordered by a hash of ``seed:key`` (then the key), which does not
depend on partitioning or row order, so the same seed and data give the same rows anywhere.
Exact sizes need the hash at which a class reaches a wanted number of rows. Histograms of the hash,
refined around the wanted ranks, find it; the rows themselves are then filtered or labelled where
they are, without a shuffle. Rows that share a key stay together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.prefix import running_totals

HASH_BITS = 60
#: Each histogram resolves this many further bits of the hash.
STEP_BITS = 12
#: Once at most this many rows lie in the bins of the wanted ranks, their hashes are counted one by one.
FEW_ROWS = 100_000


def seeded_hash(key: str | Column, seed: int) -> Column:
    """A 60-bit integer from ``md5(seed || ':' || key)``; the same in any engine with MD5."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_rank(df: DataFrame, key: str, seed: int, by: Sequence[str] = (), n_buckets: int = 64, name: str = "_rank") -> DataFrame:
    """Adds the 1-based rank of each row in the seeded order, within ``by`` groups."""
    tmp = df.withColumns({"_h": seeded_hash(key, seed), "_one": F.lit(1)})
    ranked = running_totals(tmp, list(by), "_h", ["_one"], n_buckets=n_buckets, prefix="_cum", tie_cols=[key])
    return ranked.withColumn(name, F.col("_cum_one")).drop("_h", "_one", "_cum_one")


def class_sizes(df: DataFrame, target: str) -> dict:
    return {r[target]: int(r["n"]) for r in df.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}


def hash_cuts(df: DataFrame, hashed: Column, ranks: Mapping, target: Column) -> dict:
    """For each class and each of its ``ranks``, the hash up to which the class has that many rows.

    A rank of 0 gives -1, a rank beyond the class's rows the largest hash."""
    rows = df.select(target.alias("c"), hashed.alias("h"))
    found = {(c, k): -1 for c, ks in ranks.items() for k in ks}
    # Per class and rank: the bin that holds the rank, and the rank within that bin.
    open_ = {(c, k): (0, k) for c, k in found if k > 0}
    shift, held = HASH_BITS, FEW_ROWS + 1
    while open_ and shift > 0:
        bins = {(c, b) for (c, _), (b, _) in open_.items()}
        inside = reduce(Column.__or__, [F.col("c").eqNullSafe(F.lit(c)) & (F.shiftright("h", shift) == b) for c, b in bins])
        finer = 0 if held <= FEW_ROWS else shift - STEP_BITS
        counts = defaultdict(list)
        for r in rows.where(inside).groupBy("c", F.shiftright("h", finer).alias("b")).agg(F.count("*").alias("n")).collect():
            counts[r["c"], r["b"] >> (shift - finer)].append((r["b"], r["n"]))
        held, settled = 0, {}
        for (c, k), (b, rank) in open_.items():
            for finer_bin, n in sorted(counts[c, b]):
                if rank <= n:
                    settled[c, k] = (finer_bin, rank)
                    held += n
                    break
                rank -= n
            else:
                found[c, k] = 2**HASH_BITS
        open_, shift = settled, finer
    return found | {at: b for at, (b, _) in open_.items()}


def cut_at_ranks(df: DataFrame, key: str, seed: int, ranks: Mapping, target: str | None = None, name: str = "_part") -> DataFrame:
    """Adds ``name``: how many of its class's ``ranks`` a row lies beyond in the seeded order.

    ``ranks`` has a list for each class of ``target``, or one list under None without ``target``."""
    hashed = F.coalesce(seeded_hash(key, seed), F.lit(0))
    cls = F.col(target) if target else F.lit(None).cast("int")
    cuts = hash_cuts(df, hashed, ranks, cls)
    part = F.lit(0)
    for c, ks in ranks.items():
        beyond = [(hashed > F.lit(cuts[c, k])).cast("int") for k in ks]
        part = F.when(cls.eqNullSafe(F.lit(c)), reduce(Column.__add__, beyond)).otherwise(part)
    return df.withColumn(name, part)


def sample(df: DataFrame, key: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by the seeded order."""
    return cut_at_ranks(df, key, seed, {None: [n]}).where("_part = 0").drop("_part")


def sample_stratified(df: DataFrame, key: str, target: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """``min(s, max(1, floor(n * s / N)))`` rows of each class of size ``s``."""
    sizes = class_sizes(df, target)
    total = sum(sizes.values())
    quotas = {c: [min(s, max(1, math.floor(n * s / total)))] for c, s in sizes.items()}
    return cut_at_ranks(df, key, seed, quotas, target).where("_part = 0").drop("_part")


def _named_parts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumn("split", F.get(F.array(*[F.lit(x) for x in names]), F.col("_part"))).drop("_part")


def split_stratified(
    df: DataFrame, key: str, target: str, valid_ratio: float = 0.15, test_ratio: float = 0.15, seed: int = 42
) -> DataFrame:
    """Adds ``split``: per class, ``round(test_ratio * s)`` test rows first, then
    ``round(valid_ratio / (1 - test_ratio) * (s - test))`` validation rows, the rest train."""
    ranks = {}
    for c, s in class_sizes(df, target).items():
        n_test = math.floor(test_ratio * s + 0.5)
        n_valid = math.floor(valid_ratio / (1 - test_ratio) * (s - n_test) + 0.5)
        ranks[c] = [n_test, n_test + n_valid]
    return _named_parts(cut_at_ranks(df, key, seed, ranks, target), ["test", "valid", "train"])


def split_by_fractions(df: DataFrame, key: str, train: float = 0.7, valid: float = 0.15, seed: int = 7) -> DataFrame:
    """Adds ``split``: exactly ``floor(n * train)`` train, ``floor(n * valid)`` valid, the rest test."""
    n = df.count()
    n_train, n_valid = math.floor(n * train), math.floor(n * valid)
    return _named_parts(cut_at_ranks(df, key, seed, {None: [n_train, n_train + n_valid]}), ["train", "valid", "test"])


def assign_folds(df: DataFrame, key: str, target: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in ``0..n_folds-1``: equal stretches of the class in the seeded order, so fold
    sizes within a class differ by at most one."""
    ranks = {c: [s * k // n_folds for k in range(1, n_folds)] or [s] for c, s in class_sizes(df, target).items()}
    return cut_at_ranks(df, key, seed, ranks, target, "fold")


def undersample(df: DataFrame, key: str, target: str, ratio: float = 3.0, seed: int = 42, positive=1) -> DataFrame:
    """Every positive row plus exactly ``min(ratio * positives, others)`` other rows."""
    pos = df.where(F.col(target) == F.lit(positive))
    neg = df.where(~(F.col(target) == F.lit(positive)) | F.col(target).isNull())
    return pos.unionByName(sample(neg, key, math.floor(ratio * pos.count()), seed))
