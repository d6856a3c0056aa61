"""Run-log reports over ``stage_log``: per-stage metrics, restart points,
failures logged as completed and stage duration statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import runlog as RL
from sluice.plans.catalog import source_table

# Pipeline stages in run order.
STAGES = (
    "bronze_ingest", "silver_clean", "enrichment", "data_quality",
    "gold_mart", "gold_aggregates", "gold_exports",
)


def stage_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "stage_log")


def stage_metrics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per run and stage: status, duration, output size and byte estimate."""
    return RL.stage_metrics(stage_log(spark, source_dir))


def restart_failed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unfinished runs and the stage each must resume from."""
    return RL.resume_points(stage_log(spark, source_dir), STAGES)


def run_status_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed stages that the log also reports as completed, and later starts."""
    return RL.failures_logged_as_completed(stage_log(spark, source_dir))


def stage_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration statistics per stage over completed runs."""
    return RL.duration_stats(RL.stage_metrics(stage_log(spark, source_dir))).select(
        "stage", "runs", "min_s", "p50_s", "p95_s", "max_s", "mean_s"
    )


_METRICS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM stage_log),
p AS (SELECT run_id, stage, count_if(event = 'start') AS s, count_if(event = 'error') AS e,
        count_if(event = 'end') AS n, min("at") FILTER (WHERE event = 'start') AS t0,
        max("at") FILTER (WHERE event IN ('end', 'error')) AS t1,
        arg_max(rows, "at") FILTER (WHERE event = 'end') AS r, arg_max(cols, "at") FILTER (WHERE event = 'end') AS c
      FROM ev GROUP BY 1, 2)
SELECT run_id, stage, CASE WHEN e > 0 THEN 'FAILED' WHEN n > 0 THEN 'COMPLETED' ELSE 'INCOMPLETE' END AS status,
  (epoch_us(t1) - epoch_us(t0)) / 1000000.0 AS duration_s, CAST(r AS BIGINT) AS rows, CAST(c AS INTEGER) AS cols,
  CAST(r AS BIGINT) * c * 100 AS est_bytes
FROM p WHERE s > 0
"""

STAGE_METRICS_REPORT_SQL = _METRICS_SQL

_ORDER_SQL = ", ".join(f"('{s}', {i})" for i, s in enumerate(STAGES))

RESTART_FAILED_RUNS_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM stage_log),
st(stage, i) AS (VALUES {_ORDER_SQL}),
ok AS (SELECT run_id, stage FROM ev GROUP BY 1, 2 HAVING count_if(event = 'end') > 0 AND count_if(event = 'error') = 0),
runs AS (SELECT run_id, max("at") AS last_event_at FROM ev GROUP BY 1),
firsts AS (SELECT r.run_id, min(st.i) AS i FROM runs r, st
           WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.run_id = r.run_id AND ok.stage = st.stage) GROUP BY 1)
SELECT f.run_id, st.stage AS resume_stage, CAST(f.i AS INTEGER) AS completed_stages, r.last_event_at
FROM firsts f JOIN st ON st.i = f.i JOIN runs r ON r.run_id = f.run_id
"""

RUN_STATUS_AUDIT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM stage_log),
er AS (SELECT run_id, stage, min("at") FILTER (WHERE event = 'error') AS error_at,
         count_if(event = 'end' AND message = 'completed') > 0 AS logged_completed
       FROM ev GROUP BY 1, 2 HAVING count_if(event = 'error') > 0)
SELECT er.run_id, er.stage, er.error_at, er.logged_completed,
  (SELECT count(DISTINCT s.stage) FROM ev s WHERE s.run_id = er.run_id AND s.event = 'start'
     AND s.at > er.error_at) AS later_stages
FROM er
"""

STAGE_DURATION_STATS_SQL = f"""
WITH m AS (SELECT * FROM ({_METRICS_SQL}) x WHERE status = 'COMPLETED' AND duration_s IS NOT NULL),
r AS (SELECT stage, duration_s, row_number() OVER (PARTITION BY stage ORDER BY duration_s) AS rn,
        count(*) OVER (PARTITION BY stage) AS n FROM m)
SELECT stage, count(*) AS runs, min(duration_s) AS min_s,
  min(duration_s) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_s,
  min(duration_s) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_s,
  max(duration_s) AS max_s, avg(duration_s) AS mean_s
FROM r GROUP BY stage
"""
