"""Web pages as WARC archives, and one capture history merged from the archives' indexes.

Spark writes the archives: each row is a record, and the line separator is the blank line that ends
a record. Reading an archive back gives a run of index entries sorted by URL key and time. Entries
are dealt out by ranges of that order, and a loser tree merges the runs that meet in a range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.native_text import document_key
from credere.llm.storage import scratch_path, written

ENTRY = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, archive string, offset long"
)
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_ARCHIVE = 5_000
ENTRIES_PER_RANGE = 200_000


def base32_sha1(content: Column) -> Column:
    """The SHA-1 of ``content`` in base32: 160 bits are 8 groups of 20 bits, each 4 characters."""
    digest = F.sha1(content)

    def characters(group: Column) -> Column:
        bits = F.conv(F.substr(digest, group * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substr(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)])

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), characters), "")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``, ``captured_at``).

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the smallest ``page_id`` is written as
    a response; the others become revisit records that name it and carry no payload. A NULL ``html``
    is an empty payload. Rows without ``page_id`` come last; repeated rows of one page are all written
    alike."""
    html = F.coalesce("html", F.lit(""))
    page = F.struct("page_id", "url", "captured_at").alias("page")
    pages = pages.select(page, document_key(F.col("page_id")).alias("key"), html.alias("html"), base32_sha1(html).alias("digest"))
    large = pages.where(F.octet_length("html") >= min_revisit_bytes).select("key", "digest").distinct()
    large = written(large, "payload-digests")
    copied = large.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(copied, "digest").where("key > refers_to")
    pages = pages.join(revisits, ["key", "digest"], "left")

    is_revisit, size = F.col("refers_to").isNotNull(), F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))
    uri = F.regexp_replace(F.regexp_replace(F.regexp_replace("page.url", "%", "%25"), "\r", "%0D"), "\n", "%0A")
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.coalesce(F.col("page.page_id").cast("string"), F.lit("none")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("page.captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("refers_to"), F.lit(">\r\n" + profile))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = pages.select(F.concat(fields, F.lit("\r\n\r\n"), block).alias("value"))
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_ARCHIVE}
    records.write.options(**options).text(path)


def url_sort_key(url: str | None) -> str:
    """Host labels from the top domain down, then the path: ``com,example)/a`` for ``http://example.com/a``."""
    if not url or "://" not in url:
        return url or ""
    host, path = re.match(r"([^/?#]*)(.*)", url.partition("://")[2], re.S).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + path


def parse_archive(name: str, content: bytes) -> Iterator[tuple]:
    """An index entry for each record of an archive; lengths, not separators, find the records."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in content[at:end].decode().split("\r\n")[1:])
        body = end + 4
        stop = body + int(head["Content-Length"])
        http = content.index(b"\r\n\r\n", body) + 4
        if head["WARC-Type"] == "response":
            payload = content[http:stop]
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
            if head["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(f"{name}: payload at byte {at} differs from its digest")
        else:
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
            size = int(re.search(rb"Content-Length: (\d+)", content[body:http])[1])
        page, refers = (re.search(r":(\d+|-\d+|none)>", head.get(k, ":none>"))[1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        url = head.get("WARC-Target-URI")
        url = url and re.sub("%(25|0D|0A)", lambda m: chr(int(m[1], 16)), url)
        number = [None if x == "none" else int(x) for x in (page, refers)]
        yield url_sort_key(url), head.get("WARC-Date", ""), number[0], url, head["WARC-Type"], digest, size, number[1], name, at
        at = stop + 4


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is None, entry[2] or 0, entry[8], entry[9]


class LoserTree:
    """Merges sorted runs; each inner node keeps the loser of its match, so that a step replays one path."""

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.size = len(self.runs)
        self.heads = [self._next(k) for k in range(self.size)]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.heads[a] <= self.heads[b] else (b, a)
        self.winner = winners[1] if self.size > 1 else 0

    def _next(self, run: int) -> tuple:
        entry = next(self.runs[run], None)
        return (True,) if entry is None else (False, _order(entry), entry)

    def __iter__(self) -> Iterator[tuple]:
        while self.size and not self.heads[self.winner][0]:
            run = self.winner
            yield self.heads[run][2]
            self.heads[run] = self._next(run)
            node = (run + self.size) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[run]:
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def _read_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in ENTRY.split(", ")]
    for batch in batches:
        for name, content in zip(batch["path"], batch["content"], strict=True):
            run = sorted(parse_archive(name, gzip.decompress(content)), key=_order)
            yield pd.DataFrame(run, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def _merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs: dict[str, list[tuple]] = {}
    columns = None
    for batch in batches:
        columns = batch.columns
        batch = batch.astype(object).where(batch.notna(), None)
        for entry in batch.itertuples(index=False, name=None):
            runs.setdefault(entry[8], []).append(entry)
    merged = list(LoserTree(sorted(run, key=_order) for run in runs.values()))  # parts of a run may arrive out of turn
    if merged:
        yield pd.DataFrame(merged, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, ordered by URL key, capture time and page."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = written(files.mapInPandas(_read_runs, ENTRY), "archive-index")
    ranges = runs.count() // ENTRIES_PER_RANGE + 1
    keys = ["url_key", "captured_at", F.col("page_id").asc_nulls_last(), "archive", "offset"]
    return runs.repartitionByRange(ranges, *keys).mapInPandas(_merge_runs, ENTRY)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and return their capture history."""
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, path)
    return capture_history(pages.sparkSession, path)
