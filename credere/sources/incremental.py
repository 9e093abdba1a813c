"""Restartable batch loads into a table, with a ledger of applied batches.

A source is cut into batches by a batch column (a load date). A commit stores the rows of the next
batches beside the target, and the ledger gains one entry that names them; that entry is the commit
point. At the end of a load, all stored rows are merged into the target at once. Its rows are dealt
into buckets by the hash of their key; a merge writes new Parquet folders for the buckets that the
rows touch and leaves the others as they are. A restart reads the ledger, goes on from the last
commit and skips stored batches, so a stopped load never loses or repeats rows. One load at a time
may write to a target.

The merges here keep, per key, the record (or records) of the greatest ordering value. Such a
merge is associative, so merging many batches at once gives the same table as merging them one at
a time, and a load writes each row twice however many commits it takes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.sources.shared_files import file_names, read_text, write_text

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]

#: Buckets of a new table. More buckets make small commits cheaper and full reads open more files.
BUCKETS = 32
_BUCKET = "_key_bucket"
_BATCH, _COMMIT = "_batch_name", "_commit_number"


class Ledger:
    """Append-only record of commits, one JSON file each, in ``<target>/_ledger``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self.path = f"{target}/_ledger"

    def entries(self) -> list[dict]:
        return [json.loads(read_text(self.spark, f"{self.path}/{n}")) for n in file_names(self.spark, self.path, ".json")]

    def applied(self) -> set[str]:
        return {b for e in self.entries() for b in e["batches"]}

    def last(self) -> dict | None:
        names = file_names(self.spark, self.path, ".json")
        return json.loads(read_text(self.spark, f"{self.path}/{names[-1]}")) if names else None

    def folders(self) -> dict[str, str]:
        """Current folder of each bucket that has rows."""
        last = self.last()
        return last["folders"] if last else {}

    def waiting(self) -> list[str]:
        """Folders of committed rows that are not merged into the table yet."""
        last = self.last()
        return last.get("waiting", []) if last else []

    def commit(self, batches: list[str], buckets: int, folders: dict[str, str], waiting: Sequence[str] = ()) -> None:
        last = self.last()
        seq = last["seq"] + 1 if last else 0
        entry = {"seq": seq, "batches": batches, "buckets": buckets, "folders": folders, "waiting": list(waiting)}
        write_text(self.spark, f"{self.path}/{seq:08d}.json", json.dumps(entry))

    def table(self) -> DataFrame | None:
        folders = self.folders()
        return self.spark.read.parquet(*folders.values()) if folders else None


def _bucket_count(ledger: Ledger, key_cols: Sequence[str], buckets: int) -> int:
    last = ledger.last()
    return last["buckets"] if last else buckets if key_cols else 1


def _merge_batch(ledger: Ledger, names: list[str], batch: DataFrame, merge: Merge, key_cols: Sequence[str], buckets: int) -> None:
    """Merge a batch into the buckets that hold its keys, and commit. ``merge`` must keep a row of each key in the batch."""
    buckets = _bucket_count(ledger, key_cols, buckets)
    # The hash by which Spark shuffles on the key, so that a task of the merge writes to few buckets.
    bucket = F.pmod(F.hash(*key_cols), F.lit(buckets)) if key_cols else F.lit(0)
    touched = [str(r[0]) for r in batch.select(bucket).distinct().collect()]
    folders = ledger.folders()
    stored = [folders[b] for b in touched if b in folders]
    merged = merge(ledger.spark.read.parquet(*stored) if stored else None, batch)
    version = f"{ledger.target}/v-{uuid.uuid4().hex[:12]}"
    merged.withColumn(_BUCKET, bucket).write.partitionBy(_BUCKET).parquet(version)
    ledger.commit(names, buckets, folders | {b: f"{version}/{_BUCKET}={b}" for b in touched})


def apply_batches(
    spark: SparkSession,
    source: DataFrame,
    batch_col: str,
    target: str,
    merge: Merge,
    batches_per_commit: int = 25,
    max_commits: int | None = None,
    key_cols: Sequence[str] = (),
    buckets: int = BUCKETS,
) -> DataFrame:
    """Apply the source's batches in ``batch_col`` order to the target and return the table.

    Every ``batches_per_commit`` batches are committed together, and a stopped run goes on after its
    last commit. ``max_commits`` stops early (to resume later). ``key_cols`` are the columns by which
    ``merge`` matches rows; without them, each load rewrites the whole table.
    """
    ledger = Ledger(spark, target)
    done = ledger.applied()
    keys = [r[0] for r in source.select(F.col(batch_col).cast("string")).distinct().collect()]
    pending = sorted(k for k in keys if k is not None and k not in done)
    groups = [pending[i : i + batches_per_commit] for i in range(0, len(pending), batches_per_commit)]
    groups = groups[:max_commits]
    if groups:
        # One pass over the source cuts it into the rows of each commit.
        rows = f"{target}/rows-{uuid.uuid4().hex[:12]}"
        number = spark.createDataFrame([(b, i) for i, group in enumerate(groups) for b in group], f"{_BATCH} string, {_COMMIT} int")
        cut = source.withColumn(_BATCH, F.col(batch_col).cast("string")).join(F.broadcast(number), _BATCH).drop(_BATCH)
        cut.write.partitionBy(_COMMIT).parquet(rows)
    for i, group in enumerate(groups):
        ledger.commit(group, _bucket_count(ledger, key_cols, buckets), ledger.folders(), [*ledger.waiting(), f"{rows}/{_COMMIT}={i}"])
    if waiting := ledger.waiting():
        _merge_batch(ledger, [], spark.read.schema(source.schema).parquet(*waiting), merge, key_cols, buckets)
    table = ledger.table()
    return source.limit(0) if table is None else table


def upsert_table(spark: SparkSession, target: str, updates: DataFrame, key_cols: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Delete target rows whose key occurs in ``updates``, then insert all of ``updates``.

    Only the buckets of these keys are written anew, and the commit goes through the ledger, so the
    table being read is never overwritten and a failed run leaves the last version intact.
    """

    def replace(state: DataFrame | None, batch: DataFrame) -> DataFrame:
        if state is None:
            return batch
        return state.join(batch.select(*key_cols).distinct(), key_cols, "left_anti").unionByName(batch)

    ledger = Ledger(spark, target)
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    _merge_batch(ledger, [f"upsert-{uuid.uuid4().hex[:8]}"], updates, replace, key_cols, buckets)
    updates.unpersist()
    table = ledger.table()
    return updates.limit(0) if table is None else table
