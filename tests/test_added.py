"""Channel mix, delivery survival and per-file landing summary against reference SQL."""

from __future__ import annotations

import pytest

from sluice.plans import analytics, history, raw
from tests.compare import assert_same

CASES = [
    ("channel_mix_by_month", analytics.channel_mix_by_month, analytics.CHANNEL_MIX_BY_MONTH_SQL),
    ("status_outcomes_by_month", analytics.status_outcomes_by_month, analytics.STATUS_OUTCOMES_BY_MONTH_SQL),
    ("delivery_survival_by_snapshot", history.delivery_survival_by_snapshot,
     history.DELIVERY_SURVIVAL_BY_SNAPSHOT_SQL),
    ("landing_summary_by_file", raw.landing_summary_by_file, raw.LANDING_SUMMARY_BY_FILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


def test_survival_adds_up(spark, sf):
    rows = history.delivery_survival_by_snapshot(spark, sf).collect()
    assert all(r.landed_rows == r.silver_rows + r.superseded_rows and r.superseded_rows >= 0 for r in rows)
