"""One pipeline day end to end: land the raw delivery in Bronze, rebuild Silver,
enrich, check quality, publish Gold and its exports, and log every stage.

Every stage reads what the previous stage stored and replaces its own outputs
whole, so a rerun of the day, or a resume from the first stage that did not
succeed, yields the same Bronze, Silver, report and Gold.  Stage events go to a
run log with the same shape as the operational ``stage_log`` (one row per
start / end / error), and each stage's row count is read back from what it
wrote (Parquet footers), which costs no pass over the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.aggregates import LEVELS
from sluice.operators.merge import table_exists
from sluice.operators.quality import all_passed, require_rows
from sluice.operators.runlog import resume_points
from sluice.plans import banking as B
from sluice.plans.gold import publish_period_totals, publish_report, quality_report
from sluice.plans.incremental import read_gold
from sluice.plans.raw import DEFAULT_DELIVERY_DAY, land_delivery
from sluice.plans.runlog import STAGES
from sluice.sources.sinks import export_tables, write_table

LOG_SCHEMA = "run_id string, stage string, event string, at timestamp, rows bigint, cols int, message string"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


#: The stages that change what readers of Gold see.
GOLD_STAGES = STAGES[STAGES.index("gold_mart"):]


class StageLog:
    """Records stage events of one run and appends them to the run log table."""

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark, self.path, self.run_id = spark, path, run_id

    def _write(self, events) -> None:
        rows = [(self.run_id, *e) for e in events]
        self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(self.path)

    def done_stages(self) -> set[str]:
        """Stages of this run that already succeeded (an error wins over an end)."""
        if not table_exists(self.spark, self.path):
            return set()
        log = self.spark.read.parquet(self.path).where(F.col("run_id") == self.run_id)
        pending = resume_points(log, STAGES).collect()
        if not pending:
            return set(STAGES) if not log.isEmpty() else set()
        return set(STAGES[: pending[0]["completed_stages"]])

    @contextmanager
    def stage(self, name: str):
        """Log the stage's 'start' with its 'end' (and recorded size) when it
        finishes, or with an 'error' when it fails.  Both events of a stage go in
        one append; a stage cut off by a lost driver leaves no events and so
        counts as not succeeded, which is what a resume needs."""
        start = (name, "start", _now(), None, None, None)
        size: dict = {}
        try:
            yield size
        except Exception as exc:
            self._write([start, (name, "error", _now(), None, None, f"{type(exc).__name__}: {exc}")])
            raise
        self._write([start, (name, "end", _now(), size.get("rows"), size.get("cols"), "completed")])


def measured_write(df: DataFrame, size: dict, path: str, write: Callable[[DataFrame], None]) -> None:
    """Run ``write`` on ``df`` and record the stored table's rows and columns.

    The count of a stored Parquet table is answered from file footers.  An
    ``observe`` on the write would also avoid a pass, but once a session has
    used observations, scoring with Spark ML models trained in it fails to
    serialize (the models keep their training summary, which holds the
    session), so the stage log does not use them.
    """
    write(df)
    size["rows"] = df.sparkSession.read.parquet(path).count()
    size["cols"] = len(df.columns)


def run_pipeline(
    spark: SparkSession,
    raw_lines: DataFrame,
    prior_transactions: DataFrame,
    prior_clients: DataFrame,
    root: str,
    run_date: dt.date = DEFAULT_DELIVERY_DAY,
    run_id: str | None = None,
    run_at: dt.datetime | None = None,
    stop_after: str | None = None,
    gate_on_quality: bool = False,
) -> DataFrame | None:
    """Run (or resume) the pipeline day ``run_date`` under ``root``.

    ``prior_*`` are the Bronze snapshots landed before this delivery; rows of
    ``run_date`` in them are superseded by this landing.  A ``run_id`` already
    in the run log resumes after its last successful stage.  ``stop_after``
    ends the run after the named stage (a planned stop).  With
    ``gate_on_quality`` the Gold stages run only when every quality check
    passed; otherwise the run ends after the report and earlier Gold stays as
    it was.  Returns the Gold totals as stored, or ``None`` when the run
    stopped before publishing them.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    run_id = run_id or f"{run_at:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
    log = StageLog(spark, f"{root}/_runs/stage_log", run_id)
    done = log.done_stages()
    bronze_tx, bronze_cl = f"{root}/bronze/transactions", f"{root}/bronze/clients"
    silver_tx, silver_cl = f"{root}/silver/transactions", f"{root}/silver/clients"
    joined, gold = f"{root}/silver/joined", f"{root}/gold"
    day = F.lit(run_date)

    def bronze_ingest(size):
        landed_tx = land_delivery(raw_lines, "transactions", bronze_tx, f"{root}/bronze/_quarantine/transactions", run_date)
        land_delivery(raw_lines, "clients", bronze_cl, f"{root}/bronze/_quarantine/clients", run_date)
        size["rows"], size["cols"] = spark.read.parquet(f"{bronze_tx}/run_date={run_date}").count(), len(landed_tx.columns)

    def silver_clean(size):
        tx = prior_transactions.where(F.col("run_date") != day).unionByName(spark.read.parquet(bronze_tx))
        cl = prior_clients.where(F.col("run_date") != day).unionByName(spark.read.parquet(bronze_cl))
        stx, scl = B.silver_transactions(tx), B.silver_clients(cl)
        require_rows(tx, "silver transactions")
        require_rows(cl, "silver clients")
        measured_write(stx, size, silver_tx, lambda d: write_table(d, silver_tx, ["year"]))
        write_table(scl, silver_cl, ["year"])

    def enrichment(size):
        stored_tx = spark.read.parquet(silver_tx)
        e = B.enrich_transactions(stored_tx, spark.read.parquet(silver_cl))
        require_rows(stored_tx, "enriched transactions")
        measured_write(e, size, joined, lambda d: write_table(d, joined, ["year"]))

    def data_quality(size):
        report = publish_report(quality_report(spark.read.parquet(joined), run_at), f"{root}/quality/report")
        size["rows"], size["cols"] = report.count(), len(report.columns)

    def gold_mart(size):
        mart = B.transactions_mart(spark.read.parquet(joined))
        measured_write(mart, size, f"{gold}/transactions_mart",
                       lambda d: write_table(d, f"{gold}/transactions_mart", ["year"]))

    def gold_aggregates(size):
        totals = publish_period_totals(spark.read.parquet(joined), gold)
        size["rows"], size["cols"] = totals.count(), len(totals.columns)

    def gold_exports(size):
        paths = export_tables(spark, f"{gold}/aggregates", f"{gold}/exports", LEVELS)
        copies = [spark.read.parquet(pq) for pq, _ in paths.values()]
        size["rows"], size["cols"] = sum(c.count() for c in copies), len({name for c in copies for name in c.columns})

    steps = dict(zip(STAGES, (bronze_ingest, silver_clean, enrichment, data_quality,
                              gold_mart, gold_aggregates, gold_exports)))
    for name in STAGES:
        if name in done:
            continue
        if name in GOLD_STAGES and gate_on_quality and not all_passed(spark.read.parquet(f"{root}/quality/report/parquet")):
            return None  # read from the stored report, so a resumed run is held back too
        with log.stage(name) as size:
            steps[name](size)
        if name == stop_after and name != STAGES[-1]:
            return None
    return read_gold(spark, gold)


def stage_log_table(spark: SparkSession, root: str) -> DataFrame:
    """The run log written by :func:`run_pipeline` under ``root``."""
    return spark.read.parquet(f"{root}/_runs/stage_log")

