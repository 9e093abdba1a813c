import math

import pytest

from credere.operators import binning
from credere.plans import binning_jobs
from credere.plans.common import applications_mart, mature_mart
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_quantile_bins_match_duckdb(spark, small_dir, con):
    assert_same(binning_jobs.quantile_bins(spark, small_dir), con, binning_jobs.QUANTILE_BINS_SQL, ["column_name", "bin"], rel=1e-9)


def test_woe_table_matches_duckdb(spark, small_dir, con):
    df = binning_jobs.woe_by_decile(spark, small_dir)
    sql = binning_jobs.WOE_BY_DECILE_SQL.replace("bins.variable,", "bins.variable AS variable,")
    assert_same(df, con, sql, ["variable", "bin"], rel=1e-7, abs_tol=1e-9)


def test_information_value_matches_duckdb(spark, small_dir, con):
    df = binning_jobs.information_value_ranking(spark, small_dir)
    assert_same(df, con, binning_jobs.INFORMATION_VALUE_SQL, ["variable"], rel=1e-9, abs_tol=1e-12)


def test_decline_reasons_are_the_greatest_losses(spark, small_dir):
    bins, _, table = binning.fit_woe(mature_mart(spark, small_dir), binning_jobs.NOTICE_VARS, "default_yn", 10)
    card = {}
    for r in table.collect():
        card.setdefault(r["variable"], {})[r["bin"]] = round(r["woe"] * 40 / math.log(2))
    want = set()
    for r in applications_mart(spark, small_dir).collect():
        own = {}
        for v, b in bins.items():
            own[v] = 0 if r[v] is None else card[v][1 + sum(r[v] > e for e in b.edges[1:-1])]
        if sum(own.values()) < 0:
            losses = sorted((own[v] - max(card[v].values()), v) for v in own)
            want |= {(r["app_id"], k, v, -loss) for k, (loss, v) in enumerate(losses[:4], 1) if loss < 0}
    got = binning_jobs.decline_reasons(spark, small_dir).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_monotone_bins_count_each_row_once(spark):
    """Bad rates rise over two halves but not over thirds; rows are not copied for each number of bins."""
    rows = [(float(x), int(x in (2, 9, 10, 11))) for x in range(12)]
    found = binning.monotone_bins(spark.createDataFrame(rows, "x double, bad int"), "x", "bad", 3)
    assert [tuple(r)[:6] for r in found.orderBy("bin").collect()] == [(2, 1, 0.0, 5.0, 6, 1), (2, 2, 6.0, 11.0, 6, 3)]
    assert "Generate" not in found._jdf.queryExecution().toString()
