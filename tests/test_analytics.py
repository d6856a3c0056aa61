"""Analytics jobs against their reference SQL, and skew-safe window helpers
against plain windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.windows import previous_row, running_total
from sluice.plans import analytics as A
from tests.compare import assert_same, spark_rows

CASES = [
    ("client_activity_summary", A.client_activity_summary, A.CLIENT_ACTIVITY_SUMMARY_SQL),
    ("top_clients_by_month", A.top_clients_by_month, A.TOP_CLIENTS_BY_MONTH_SQL),
    ("segment_totals", A.segment_totals, A.SEGMENT_TOTALS_SQL),
    ("age_band_totals", A.age_band_totals, A.AGE_BAND_TOTALS_SQL),
    ("account_latest_balance", A.account_latest_balance, A.ACCOUNT_LATEST_BALANCE_SQL),
    ("running_amount_per_account", A.running_amount_per_account, A.RUNNING_AMOUNT_PER_ACCOUNT_SQL),
    ("rolling_30day_client_totals", A.rolling_30day_client_totals, A.ROLLING_30DAY_CLIENT_TOTALS_SQL),
    ("client_amount_outliers", A.client_amount_outliers, A.CLIENT_AMOUNT_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


def _rows(spark):
    # A hot group "h" spread over several days, a null group and a null tie key.
    data = [
        ("h", "2024-01-01", "a", 1.0), ("h", "2024-01-01", "b", 2.0), ("h", "2024-01-02", None, 4.0),
        ("h", "2024-01-02", "c", 8.0), ("h", "2024-01-05", "d", 16.0), ("g", "2024-01-01", "e", 32.0),
        (None, "2024-01-03", "f", 64.0), (None, "2024-01-04", "g", 128.0),
    ]
    return spark.createDataFrame(data, "grp string, d string, t string, v double").withColumn(
        "d", F.to_date("d")
    )


def test_running_total_equals_plain_window(spark):
    df = _rows(spark)
    got = running_total(df, "grp", "d", "t", "v", "run")
    w = Window.partitionBy("grp").orderBy("d", F.col("t").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    want = df.withColumn("run", F.sum("v").over(w))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_previous_row_equals_plain_lag(spark):
    df = _rows(spark)
    got = previous_row(df, "grp", "d", "t", ["v"])
    w = Window.partitionBy("grp").orderBy("d", F.col("t").asc_nulls_first())
    want = df.withColumn("prev_v", F.lag("v").over(w))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_amount_balance_consistency_counts_pairs(spark, sf):
    out = A.amount_balance_consistency(spark, sf)
    assert out.columns == ["account_id", "transactions", "checked_pairs", "inconsistent_pairs", "inconsistent_share"]
    bad = out.where("checked_pairs > transactions - 1 OR inconsistent_pairs > checked_pairs").count()
    assert bad == 0
