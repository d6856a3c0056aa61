"""Every job with reference SQL, rerun on the small tables full of nulls,
repeated rows and repeated keys (the ``odd`` folder beside the scale folders)."""

from __future__ import annotations

import os

import pytest

from tests import test_activity, test_added, test_analytics, test_deliveries, test_gold, test_history, test_layout_runlog, test_raw, test_silver
from tests.compare import assert_same
from tests.conftest import TABLES

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
CASES = [
    *test_silver.CASES, *test_gold.CASES, *test_analytics.CASES, *test_history.CASES,
    *test_raw.CASES, *test_layout_runlog.CASES, *test_added.CASES, *test_activity.CASES, *test_deliveries.CASES,
]


@pytest.fixture(scope="module")
def odd_duck():
    if not os.path.isdir(ODD):
        pytest.skip("no odd tables beside the scale folders")
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ODD}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd_duck, name, job, sql):
    assert_same(job(spark, ODD), odd_duck, sql)
