"""Enriched, quality and Gold jobs against their reference SQL."""

from __future__ import annotations

import pytest

from sluice.plans import gold
from tests.compare import assert_same

CASES = [
    ("enrich_joined_transactions", gold.enrich_joined_transactions, gold.ENRICH_JOINED_TRANSACTIONS_SQL),
    ("gold_transactions_mart", gold.gold_transactions_mart, gold.GOLD_TRANSACTIONS_MART_SQL),
    ("gold_period_totals", gold.gold_period_totals, gold.GOLD_PERIOD_TOTALS_SQL),
    ("gold_reexport_aggregates", gold.gold_reexport_aggregates, gold.GOLD_REEXPORT_AGGREGATES_SQL),
    ("quality_report_run", gold.quality_report_run, gold.QUALITY_REPORT_RUN_SQL),
    ("quality_checks_pre_dedup", gold.quality_checks_pre_dedup, gold.QUALITY_CHECKS_PRE_DEDUP_SQL),
    ("rule_violations", gold.rule_violations, gold.RULE_VIOLATIONS_SQL),
    ("gate_gold_on_quality", gold.gate_gold_on_quality, gold.GATE_GOLD_ON_QUALITY_SQL),
    ("partitioned_write_year_month", gold.partitioned_write_year_month, gold.PARTITIONED_WRITE_YEAR_MONTH_SQL),
    ("weekly_totals_iso_year", gold.weekly_totals_iso_year, gold.WEEKLY_TOTALS_ISO_YEAR_SQL),
    ("currency_totals_by_month", gold.currency_totals_by_month, gold.CURRENCY_TOTALS_BY_MONTH_SQL),
    ("high_value_ratio_by_month", gold.high_value_ratio_by_month, gold.HIGH_VALUE_RATIO_BY_MONTH_SQL),
    ("month_over_month_growth", gold.month_over_month_growth, gold.MONTH_OVER_MONTH_GROWTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)
