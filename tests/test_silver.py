"""Silver jobs against their reference SQL, plus typing edge cases."""

from __future__ import annotations

import pytest

from sluice.plans import silver
from tests.compare import assert_same

CASES = [
    ("conform_transactions", silver.conform_transactions, silver.CONFORM_TRANSACTIONS_SQL),
    ("conform_clients", silver.conform_clients, silver.CONFORM_CLIENTS_SQL),
    ("clean_silver_transactions", silver.clean_silver_transactions, silver.CLEAN_SILVER_TRANSACTIONS_SQL),
    ("clean_silver_clients", silver.clean_silver_clients, silver.CLEAN_SILVER_CLIENTS_SQL),
    ("fill_numeric_zero", silver.fill_numeric_zero, silver.FILL_NUMERIC_ZERO_SQL),
    ("dedup_exact_rows", silver.dedup_exact_rows, silver.DEDUP_EXACT_ROWS_SQL),
    ("distinct_years", silver.distinct_years, silver.DISTINCT_YEARS_SQL),
    ("row_count", silver.row_count, silver.ROW_COUNT_SQL),
    ("duplicate_keys", silver.duplicate_keys, silver.DUPLICATE_KEYS_SQL),
    ("preview_rows", silver.preview_rows, silver.PREVIEW_ROWS_SQL),
    ("calendar_parts", silver.calendar_parts, silver.CALENDAR_PARTS_SQL),
    ("bronze_snapshot_counts", silver.bronze_snapshot_counts, silver.BRONZE_SNAPSHOT_COUNTS_SQL),
    ("referential_orphans", silver.referential_orphans, silver.REFERENTIAL_ORPHANS_SQL),
    ("dormant_clients", silver.dormant_clients, silver.DORMANT_CLIENTS_SQL),
    ("category_value_profile", silver.category_value_profile, silver.CATEGORY_VALUE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)
