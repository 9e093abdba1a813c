"""Decision jobs: apply a policy to scored applications and keep the decision table current."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import strategy
from credere.session import work_dir
from credere.sources.files import write_mart
from credere.sources.incremental import upsert_table

DECISION_COLUMNS = ["app_id", "score", "grade", "limit_pct", "rate", "decision", "override_flag", "override_reason"]


def decide_and_store(
    spark: SparkSession,
    tiered: DataFrame,
    overrides: Sequence[strategy.Override],
    out_dir: str | None = None,
) -> DataFrame:
    """Apply ordered overrides to tier decisions, upsert the decisions on ``app_id`` into the
    decision table, and write a summary (counts per decision and per grade) and the number of
    decisions each override changed. Returns the decisions of this run."""
    out_dir = out_dir or work_dir(spark, "decisions")
    changed = strategy.override_change_counts(tiered, overrides)
    decided = strategy.apply_overrides(tiered, overrides).select(*DECISION_COLUMNS)
    table = upsert_table(spark, os.path.join(out_dir, "decision_table"), decided, ["app_id"])
    summary = decided.groupingSets([["decision"], ["grade"]], "decision", "grade").agg(F.count(F.lit(1)).alias("n"))
    write_mart(summary, os.path.join(out_dir, "summary"))
    write_mart(changed, os.path.join(out_dir, "override_changes"))
    return table.select(*DECISION_COLUMNS)
