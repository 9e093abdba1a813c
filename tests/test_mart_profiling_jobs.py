"""Mart and profiling jobs compared with DuckDB over the same tables, including the odd copy."""

import os

import pytest
from pyspark.sql import types as T

from credere.plans import mart_jobs, profiling_jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


def test_resolve_versions(spark, data):
    d, con = data
    assert_same(mart_jobs.resolve_versions(spark, d), con, mart_jobs.RESOLVE_VERSIONS_SQL, ["app_id"])


def test_partner_volume(spark, data):
    d, con = data
    assert_same(mart_jobs.partner_volume(spark, d), con, mart_jobs.PARTNER_VOLUME_SQL, ["partner_id", "product"], rel=1e-9)


def test_latest_account_state(spark, data):
    d, con = data
    assert_same(mart_jobs.latest_account_months(spark, d), con, mart_jobs.LATEST_ACCOUNT_SQL, ["cust_id", "month"])


def test_customer_features(spark, data):
    d, con = data
    assert_same(mart_jobs.customer_features(spark, d), con, mart_jobs.CUSTOMER_FEATURES_SQL, ["cust_id"], rel=1e-9)


def test_missing_summary(spark, data):
    d, con = data
    apps = spark.read.parquet(os.path.join(d, "applications.parquet"))
    doubles = {f.name for f in apps.schema.fields if isinstance(f.dataType, T.DoubleType)}
    sql = profiling_jobs.missing_sql(apps.columns, doubles)
    assert_same(profiling_jobs.application_missingness(spark, d), con, sql, ["column_name"])


def test_category_frequencies(spark, data):
    d, con = data
    assert_same(profiling_jobs.application_category_frequencies(spark, d), con, profiling_jobs.CATEGORY_FREQUENCIES_SQL, ["column_name", "rank"])


def test_describe(spark, data):
    d, con = data
    assert_same(profiling_jobs.describe_applications(spark, d), con, profiling_jobs.DESCRIBE_SQL, ["column_name"], rel=1e-9)


def test_category_codes(spark, data):
    d, con = data
    assert_same(mart_jobs.category_codes(spark, d), con, mart_jobs.CATEGORY_CODES_SQL, ["column_name", "value"])


def test_variable_profile_top_values(spark, data):
    d, con = data
    rows = {r["column_name"]: r for r in profiling_jobs.application_profile(spark, d).collect()}
    top = con.execute(
        "SELECT channel, count(*) AS n FROM applications WHERE channel IS NOT NULL GROUP BY channel ORDER BY n DESC, channel LIMIT 1"
    ).fetchone()
    assert (rows["channel"]["top_value"], rows["channel"]["top_n"]) == (top[0], top[1])
    assert rows["income"]["top_value"] is None and rows["income"]["spark_type"] == "double"


def test_vintage_default_rates(spark, data):
    d, con = data
    assert_same(profiling_jobs.vintage_default_rates(spark, d), con, profiling_jobs.VINTAGE_DEFAULT_SQL, ["month"], rel=1e-9)


@pytest.mark.parametrize(
    "job,sql,key",
    [
        ("application_outliers", "OUTLIER_SQL", ["column_name"]),
        ("application_shape", "SHAPE_SQL", ["column_name"]),
        ("application_categoricals", "CATEGORICALS_SQL", ["column_name"]),
        ("utilization_range_check", "UTILIZATION_SQL", ["n_rows"]),
        ("default_class_weights", "CLASS_WEIGHTS_SQL", ["default_yn"]),
    ],
)
def test_profiling_twins(spark, data, job, sql, key):
    d, con = data
    assert_same(getattr(profiling_jobs, job)(spark, d), con, getattr(profiling_jobs, sql), key, rel=1e-8, abs_tol=1e-9)


@pytest.mark.parametrize(
    "job,sql,key",
    [
        ("coerce_application_types", "COERCE_SQL", ["app_id", "loaded_at"]),
        ("segment_lookup", "SEGMENT_LOOKUP_SQL", ["app_id", "loaded_at"]),
        ("hashed_borrowers", "HASHED_BORROWERS_SQL", ["cust_hash"]),
        ("prepared_applications", "PREPARED_SQL", ["app_id"]),
        ("decision_page", "DECISION_PAGE_SQL", ["pos"]),
    ],
)
def test_mart_twins(spark, data, job, sql, key):
    d, con = data
    df = getattr(mart_jobs, job)(spark, d)
    if key == ["app_id", "loaded_at"]:
        df = df.dropDuplicates()
        sql = f"SELECT DISTINCT * FROM ({getattr(mart_jobs, sql)})"
    else:
        sql = getattr(mart_jobs, sql)
    assert_same(df, con, sql, key, rel=1e-9)
