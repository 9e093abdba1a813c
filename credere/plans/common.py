"""Inputs shared by the jobs: the current application mart and its mature rows.

Resolving the raw feed to one current record per application is a full shuffle. Many jobs
start from that mart, often in several passes (fit, then apply), so it is written once per
input as Parquet under the session's checkpoint folder and read back, column-pruned, by every
later pass and job. The written copy is keyed by the input's file names, sizes and
modification times, so a changed input is resolved again.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from credere.operators.mart import current_applications, mature, with_ratios
from credere.session import checkpoint_root
from credere.sources.tables import load_table

_READY = "_READY"


def _fingerprint(path: str) -> str | None:
    """Names, sizes and modification times of a local file or folder; None if not local."""
    if "://" in path and not path.startswith("file:"):
        return None
    path = path.removeprefix("file:")
    if not os.path.exists(path):
        return None
    entries = []
    if os.path.isdir(path):
        for base, _, files in sorted(os.walk(path)):
            for f in sorted(files):
                st = os.stat(os.path.join(base, f))
                entries.append(f"{os.path.join(base, f)}:{st.st_size}:{st.st_mtime_ns}")
    else:
        st = os.stat(path)
        entries.append(f"{os.path.abspath(path)}:{st.st_size}:{st.st_mtime_ns}")
    return hashlib.sha1("|".join(entries).encode()).hexdigest()[:20]


def materialized_current_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record per application (NaN as NULL), written once per input and reused."""
    src = os.path.join(data_dir, "applications.parquet")
    key = _fingerprint(src)
    root = checkpoint_root(spark)
    if key is None or "://" in root:
        return current_applications(load_table(spark, data_dir, "applications"))
    folder = os.path.join(root, "current_applications", key)
    marker = os.path.join(folder, _READY)
    if os.path.exists(marker):
        with open(marker, encoding="utf-8") as fh:
            return spark.read.parquet(fh.read().strip())
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, uuid.uuid4().hex[:12])
    current_applications(load_table(spark, data_dir, "applications")).write.parquet(target)
    tmp = os.path.join(folder, f".{uuid.uuid4().hex[:8]}.tmp")
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write(target)
    os.replace(tmp, marker)
    return spark.read.parquet(target)


def applications_mart(spark: SparkSession, data_dir: str, ratios: bool = True) -> DataFrame:
    """Current record per application (NaN as NULL), with the two policy ratios."""
    mart = materialized_current_applications(spark, data_dir)
    return with_ratios(mart) if ratios else mart


def mature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications whose default outcome is known."""
    return mature(applications_mart(spark, data_dir))


def small_table_rows(df: DataFrame, max_rows: int = 10_000) -> list:
    """Collect a specification table after checking that it is small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"specification table has more than {max_rows} rows")
    return rows
