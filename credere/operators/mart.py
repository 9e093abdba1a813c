"""The application mart: current application records with the derived ratios.

Every modelling and policy job starts from the same view of the raw feed: per application the
record with the greatest load time, NaN read as NULL, plus the two ratios the policies use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.functions.expressions import debt_ratio, nans_as_nulls, util_rate
from credere.operators.versions import latest_by_key

#: Applications before this instant form the development (training) period.
DEV_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

ID_COLUMNS = ("app_id", "cust_id", "partner_id")
TARGET = "default_yn"

#: Numeric application fields used as model features, in table order.
NUMERIC_FEATURES = (
    "requested_amount",
    "income",
    "total_debt",
    "used_limit",
    "credit_limit",
    "overdue_cnt",
    "inquiry_cnt_6m",
    "age",
    "fraud_flag",
)


def current_applications(applications: DataFrame) -> DataFrame:
    """Per ``app_id`` the record with the greatest ``loaded_at``; NaN as NULL."""
    return nans_as_nulls(latest_by_key(applications, ["app_id"], ["loaded_at"]))


def with_ratios(df: DataFrame) -> DataFrame:
    """Adds ``debt_ratio = total_debt / (income + 1)`` and ``util_rate = used_limit / (credit_limit + 1)``."""
    return df.withColumns({"debt_ratio": debt_ratio(), "util_rate": util_rate()})


def mature(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows whose outcome is known."""
    return df.where(F.col(target).isNotNull())


def dev_flag(ts_col: str = "applied_at", cutoff: dt.datetime = DEV_CUTOFF):
    return F.col(ts_col) < F.lit(cutoff)


def with_period(df: DataFrame, ts_col: str = "applied_at", cutoff: dt.datetime = DEV_CUTOFF, dev: str = "dev", val: str = "val") -> DataFrame:
    """Adds ``sample`` = ``dev`` before the cutoff, else ``val``."""
    return df.withColumn("sample", F.when(dev_flag(ts_col, cutoff), F.lit(dev)).otherwise(F.lit(val)))


def model_features(with_ratio_cols: bool = True) -> list[str]:
    feats = list(NUMERIC_FEATURES)
    if with_ratio_cols:
        feats += ["debt_ratio", "util_rate"]
    return feats
