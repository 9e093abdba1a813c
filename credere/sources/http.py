"""Posting rows as JSON record batches to an HTTP endpoint.

Rows are grouped into numbered batches of at most ``batch_size`` records by their position in a
stated order; each batch becomes one JSON array. Sending happens on the executors, one
partition of batches per task, through a transport callable (``urllib`` by default, or one a
caller injects). Any status other than 200, 201 or 202 fails the task. Delivery is at least
once: a retried task re-posts its batches, each carrying its batch number so the receiver can
drop repeats.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.operators.combine import global_row_number

OK_STATUS = (200, 201, 202)

Transport = Callable[[str, bytes, Mapping[str, str]], int]


def urllib_transport(timeout: float = 30.0) -> Transport:
    def send(url: str, body: bytes, headers: Mapping[str, str]) -> int:
        req = urllib.request.Request(url, data=body, headers=dict(headers), method="POST")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status

    return send


def json_batches(df: DataFrame, order: Sequence[Column], batch_size: int = 1000) -> DataFrame:
    """``(batch_no, n_records, payload)``: rows as JSON records with NULL fields kept, ``batch_size`` per batch."""
    numbered = global_row_number(df, order, "_pos")
    rec = numbered.select(
        F.floor((F.col("_pos") - 1) / F.lit(batch_size)).cast("long").alias("batch_no"),
        F.col("_pos"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("_rec"),
    )
    grouped = rec.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_list(F.struct("_pos", "_rec"))).alias("_items"),
    )
    return grouped.select(
        "batch_no",
        "n_records",
        F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["_rec"]), ","), F.lit("]")).alias("payload"),
    )


def post_batches(
    batches: DataFrame,
    endpoint: str,
    headers: Mapping[str, str] | None = None,
    transport_factory: Callable[[], Transport] = urllib_transport,
) -> None:
    """POST every batch's payload; a status outside 200, 201, 202 raises in the task."""
    hdrs = {"Content-Type": "application/json", **(headers or {})}

    def send_partition(rows):
        send = transport_factory()
        for r in rows:
            status = send(endpoint, r["payload"].encode("utf-8"), {**hdrs, "X-Batch-No": str(r["batch_no"])})
            if status not in OK_STATUS:
                raise RuntimeError(f"batch {r['batch_no']} rejected with status {status}")

    batches.foreachPartition(send_partition)


def records_of(payload: str) -> list[dict]:
    return json.loads(payload)
