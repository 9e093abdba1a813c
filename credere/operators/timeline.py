"""Account behaviour as it was known at the time of each application.

Snapshots of a month may be restated later, so what was known depends on when one asks. Applications
and snapshots of a customer are laid on one time line, and each month's latest snapshot is carried
forward along it: a row of the result sees only what was reported before it. Partitions are sorted and
read as a stream that holds one customer's months at a time. Customers with very many rows are cut into
stretches of time, each of which starts from the months known by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one customer that one task reads; more are cut into stretches of about so many.
STRETCH_ROWS = 1_000_000

_VERSION = ["at", "overdue_days", "used_limit", "credit_limit"]
_KNOWN = "app_id long, n_months long, last_month string, last_overdue int, max_overdue int, mean_util double, n_prior_apps long"


def _stretches(events: DataFrame, stretch_rows: int) -> DataFrame:
    """``events`` with ``stretch``: 0, or for customers with many rows the number of time cuts before the row.

    Later stretches begin with the latest snapshot of each month before them and the number of earlier applications."""
    sizes = events.groupBy("cust_id").count().where(F.col("count") > stretch_rows)
    most = sizes.agg(F.max("count")).first()[0]
    if most is None:
        return events.withColumn("stretch", F.lit(0))
    # At most one row for each ``stretch_rows`` rows of the input, so few enough to broadcast.
    parts = most // stretch_rows + 1
    large = events.join(F.broadcast(sizes.select("cust_id")), "cust_id", "left_semi")
    cuts = large.groupBy("cust_id").agg(F.percentile_approx(F.unix_micros("at"), [k / parts for k in range(1, parts)], 10 * parts).alias("cuts"))
    before = F.size(F.filter("cuts", lambda c: c < F.unix_micros("at")))
    events = events.join(F.broadcast(cuts), "cust_id", "left").withColumn("stretch", F.coalesce(before, F.lit(0))).drop("cuts")
    large = events.join(F.broadcast(cuts.select("cust_id")), "cust_id", "left_semi")
    latest = F.max(F.struct(*_VERSION, "util")).alias("v")
    later = F.explode(F.sequence(F.col("stretch") + 1, F.lit(parts))).alias("stretch")
    months = large.where("month IS NOT NULL").groupBy("cust_id", "month", "stretch").agg(latest)
    months = months.select("cust_id", "month", later, "v").groupBy("cust_id", "month", "stretch").agg(F.max("v").alias("v"))
    apps = large.where("month IS NULL").groupBy("cust_id", "stretch").agg(F.count("*").alias("n"), F.min("at").alias("at"))
    apps = apps.select("cust_id", later, "n", "at").groupBy("cust_id", "stretch").agg(F.sum("n").alias("earlier_apps"), F.min("at").alias("at"))
    carried = months.select("cust_id", "month", "stretch", "v.*")
    return events.unionByName(carried, allowMissingColumns=True).unionByName(apps, allowMissingColumns=True)


def _carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is known at each application of a stream of sorted events."""
    customer, months, prior, tied, last_at = None, {}, 0, 0, None
    for batch in batches:
        out = []
        for cust_id, stretch, at, app_id, month, overdue, util, earlier in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (cust_id, stretch) != customer:
                customer, months, prior, tied, last_at = (cust_id, stretch), {}, 0, 0, None
            if month is not None:
                months[month] = overdue, util
            elif earlier is not None:
                prior = earlier
            else:
                # Applications of one moment are not earlier than each other.
                prior, tied, last_at = (prior, tied + 1, at) if at == last_at else (prior + tied, 1, at)
                utils = [u for _, u in months.values() if u is not None]
                last = max(months, default=None)
                known = (last, months[last][0], max(o for o, _ in months.values())) if months else (None,) * 3
                out.append((app_id, len(months), *known, sum(utils) / len(utils) if utils else None, prior))
        names, kinds = zip(*(c.split() for c in _KNOWN.split(", ")), strict=True)
        kinds = [{"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}[k] for k in kinds]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)], names=list(names))


def known_behaviour(applications: DataFrame, snapshots: DataFrame, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """What was known of each application's customer just before ``applied_at``.

    ``applications`` has one row per ``app_id``, with ``cust_id`` and ``applied_at``; ``snapshots`` has
    ``cust_id``, ``month``, ``reported_at``, ``overdue_days``, ``used_limit`` and ``credit_limit``. Of the
    snapshots of a month reported by then, the last one counts; among those of one moment, the one with
    the greatest overdue days, used limit and credit limit. Returns ``app_id``, ``n_months``, ``last_month`` and
    its ``last_overdue``, ``max_overdue``, ``mean_util`` (used over credit limit, where that is above 0) and
    ``n_prior_apps``. With nothing known, counts are 0 and the rest is NULL, as for applications without customer."""
    util = F.when(F.col("credit_limit") > 0, F.col("used_limit") / F.col("credit_limit")).alias("util")
    versions = snapshots.select("cust_id", F.col("reported_at").alias("at"), "month", "overdue_days", "used_limit", "credit_limit", util)
    named = applications.where("cust_id IS NOT NULL").select("cust_id", F.col("applied_at").alias("at"), "app_id")
    events = named.unionByName(versions.where("cust_id IS NOT NULL AND month IS NOT NULL"), allowMissingColumns=True)
    events = _stretches(events.withColumn("earlier_apps", F.lit(None).cast("long")), stretch_rows)
    # Carried counts come first; an application comes before the snapshots of its own moment.
    first = F.when(F.col("earlier_apps").isNotNull(), 0).otherwise(1)
    order = ["cust_id", "stretch", first, "at", F.col("month").isNotNull(), "overdue_days", "used_limit", "credit_limit"]
    lined_up = events.repartition("cust_id", "stretch").sortWithinPartitions(*order)
    known = lined_up.select("cust_id", "stretch", "at", "app_id", "month", "overdue_days", "util", "earlier_apps").mapInArrow(_carry_forward, _KNOWN)
    nothing = applications.where("cust_id IS NULL").select("app_id", F.lit(0).cast("long").alias("n_months"), F.lit(0).cast("long").alias("n_prior_apps"))
    return known.unionByName(nothing, allowMissingColumns=True)
