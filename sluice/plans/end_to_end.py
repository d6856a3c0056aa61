"""The end-to-end day over the landed tables: prior Bronze snapshots from
``bank_transactions`` and ``bank_clients``, the new delivery from
``raw_csv_lines``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.catalog import source_table
from sluice.plans.gold import DEFAULT_RUN_AT, PERIOD_TOTALS_SQL
from sluice.plans.pipeline import run_pipeline
from sluice.plans.raw import DEFAULT_DELIVERY_DAY, INGEST_BRONZE_CLIENTS_SQL, INGEST_BRONZE_TRANSACTIONS_SQL
from sluice.workspace import fresh_root


def run_end_to_end(
    spark: SparkSession, source_dir: str, root: str | None = None,
    run_date: dt.date = DEFAULT_DELIVERY_DAY, run_id: str | None = None,
) -> DataFrame:
    """Land the raw delivery of ``run_date`` and rebuild every layer; returns Gold."""
    root = root or fresh_root(spark, "pipeline")
    return run_pipeline(
        spark,
        source_table(spark, source_dir, "raw_csv_lines"),
        source_table(spark, source_dir, "bank_transactions"),
        source_table(spark, source_dir, "bank_clients"),
        root,
        run_date,
        run_id=run_id,
        run_at=DEFAULT_RUN_AT,
    )


RUN_END_TO_END_SQL = PERIOD_TOTALS_SQL.replace(
    "FROM bank_transactions\n",
    f"FROM (SELECT * FROM bank_transactions UNION ALL ({INGEST_BRONZE_TRANSACTIONS_SQL})) bank_transactions\n",
).replace(
    "FROM bank_clients\n",
    f"FROM (SELECT * FROM bank_clients UNION ALL ({INGEST_BRONZE_CLIENTS_SQL})) bank_clients\n",
)
