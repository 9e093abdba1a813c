"""Allow and block rules for URLs, looked up by a blocked Bloom filter and an exact join.

A rule names a host and the start of a path. Each distinct URL is expanded into the keys that a
rule for it could have: its host and parent domains, with the path cut to the lengths that rules
use. The Bloom filter of listed keys drops almost all of them before the exact join, which removes
the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.llm.native_text import ascii_lower

WORDS = 4
BITS_PER_KEY = 16
#: Rules and filter blocks up to this many rows are broadcast; longer lists are shuffled.
BROADCAST_ROWS = 200_000


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (after ``://``, A to Z in lower case) and ``path`` (up to ``?`` or ``#``)."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _bits(key: Column) -> list[Column]:
    """One bit for each word of the key's block."""
    h = F.xxhash64(F.lit(1), key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int")) for k in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of column ``key``: a row for each block that has a bit set."""
    bits = {f"bit{k}": b for k, b in enumerate(_bits(F.col("key")))}
    rows = keys.select(_block(F.col("key"), blocks).alias("block"), *[b.alias(n) for n, b in bits.items()])
    return rows.groupBy("block").agg(*[F.bit_or(n).alias(f"word{k}") for k, n in enumerate(bits)])


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's path. The rule with the longest host and path together
    wins, then the longer host. Without a fitting rule, ``rule`` is NULL and the verdict is
    ``default``; so it is for a NULL URL or one without ``://``. Repeated rules count once."""
    rules = rules.dropDuplicates(["host", "path"]).select("host", "path", "verdict", F.concat("host", "path").alias("key"))
    facts = rules.agg(F.count("*"), F.max(F.size(F.split("host", r"\."))), F.collect_set(F.char_length("path"))).first()
    listed, depth, lengths = facts[0], facts[1] or 1, sorted(facts[2])
    small = F.broadcast if listed <= BROADCAST_ROWS else (lambda df: df)
    blocks = max(1, listed * BITS_PER_KEY // (64 * WORDS))

    pages = with_host_and_path(pages)
    urls = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))),
        lambda k: F.array_join(F.slice(labels, -k, k), "."),
    )
    urls = urls.withColumn("length", F.explode(F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")))
    urls = urls.where(F.char_length("path") >= F.col("length")).withColumn("parent", F.explode(parents))
    keys = urls.withColumn("start", F.expr("substring(path, 1, length)")).withColumn("key", F.concat("parent", "start"))
    set_bits = [F.col(f"word{k}").bitwiseAND(b) != 0 for k, b in enumerate(_bits(F.col("key")))]
    possible = keys.withColumn("block", _block(F.col("key"), blocks)).join(small(bloom_blocks(rules, blocks)), "block")
    for is_set in set_bits:
        possible = possible.where(is_set)
    exact = rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), "verdict", F.col("key").alias("rule"))
    fitting = possible.drop("block", "key").join(small(exact), ["parent", "start"])
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.char_length("rule"), F.char_length("parent"))).alias("best")
    decided = fitting.groupBy("host", "path").agg(best).select("host", "path", "best.*")
    # Columns of these names in the input give way to the result's.
    return pages.drop("rule", "verdict").join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
