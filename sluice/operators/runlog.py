"""Pipeline run logs: one row per stage event (``run_id``, ``stage``, ``event``
'start' / 'end' / 'error', ``at``, ``rows``, ``cols``, ``message``).

Repeated identical log rows count once.  Every summary is an aggregate per
(run, stage) or per run, so a log of millions of runs is summarised in a
single pass; no run's events are gathered into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import join_null_safe
from sluice.operators.windows import nearest_ranks
from sluice.workspace import stage_table

# Bytes assumed per cell when sizing a stage's output from rows × columns.
BYTES_PER_CELL = 100


def _micros(c: str):
    return F.unix_micros(F.col(c))


def is_(event: str):
    return F.col("event") == event


def stage_metrics(log: DataFrame) -> DataFrame:
    """One row per (run, stage) with a 'start' event: status, duration in
    seconds, the output size from its 'end' event and a byte estimate."""
    ev = log.distinct()
    per = ev.groupBy("run_id", "stage").agg(
        F.count_if(is_("start")).alias("__starts"),
        F.count_if(is_("error")).alias("__errors"),
        F.count_if(is_("end")).alias("__ends"),
        F.min(F.when(is_("start"), F.col("at"))).alias("__t0"),
        F.max(F.when(is_("end") | is_("error"), F.col("at"))).alias("__t1"),
        F.max_by(F.struct("rows", "cols"), F.when(is_("end"), F.col("at"))).alias("__size"),
    ).where(F.col("__starts") > 0)
    status = (
        F.when(F.col("__errors") > 0, "FAILED").when(F.col("__ends") > 0, "COMPLETED").otherwise("INCOMPLETE")
    )
    duration = (F.unix_micros("__t1") - F.unix_micros("__t0")) / F.lit(1_000_000.0)
    rows, cols = F.col("__size.rows").cast("bigint"), F.col("__size.cols").cast("int")
    return per.select(
        "run_id", "stage", status.alias("status"), duration.alias("duration_s"),
        rows.alias("rows"), cols.alias("cols"), (rows * cols * BYTES_PER_CELL).alias("est_bytes"),
    )


def resume_points(log: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Runs in which not every stage succeeded, with the stage to resume from.

    A stage succeeded if it logged an 'end' and no 'error' (an error wins over a
    completion logged by mistake).  Each stage's success is one conditional
    aggregate per run, so no per-run list is built.
    """
    ev = log.distinct()
    per_stage = ev.groupBy("run_id", "stage").agg(
        (F.count_if(F.col("event") == "end") > 0) & (F.count_if(F.col("event") == "error") == 0)
    ).toDF("run_id", "stage", "ok")
    per_run = per_stage.groupBy("run_id").agg(
        *[F.max(F.when((F.col("stage") == s) & F.col("ok"), 1).otherwise(0)).alias(f"__s{i}")
          for i, s in enumerate(stages)]
    )
    resume = F.lit(None).cast("string")
    done = F.lit(None).cast("int")
    for i in reversed(range(len(stages))):
        resume = F.when(F.col(f"__s{i}") == 0, F.lit(stages[i])).otherwise(resume)
        done = F.when(F.col(f"__s{i}") == 0, F.lit(i)).otherwise(done)
    last = ev.groupBy("run_id").agg(F.max("at").alias("last_event_at"))
    return (
        per_run.where(resume.isNotNull())
        .select("run_id", resume.alias("resume_stage"), done.alias("completed_stages"))
        .join(last, "run_id")
    )


def failures_logged_as_completed(log: DataFrame) -> DataFrame:
    """Stages with an 'error' event, whether they also logged 'completed', and
    how many distinct stages of the run started after the error."""
    ev = log.distinct()
    errors = ev.groupBy("run_id", "stage").agg(
        F.min(F.when(F.col("event") == "error", F.col("at"))).alias("error_at"),
        (F.count_if((F.col("event") == "end") & (F.col("message") == "completed")) > 0).alias("logged_completed"),
    ).where(F.col("error_at").isNotNull())
    starts = ev.where(F.col("event") == "start").select(
        "run_id", F.col("stage").alias("__started"), F.col("at").alias("__start_at")
    )
    later = (
        errors.join(starts, "run_id", "left")
        .groupBy("run_id", "stage", "error_at", "logged_completed")
        .agg(F.count_distinct(F.when(F.col("__start_at") > F.col("error_at"), F.col("__started"))).alias("later_stages"))
    )
    return later


def duration_stats(metrics: DataFrame) -> DataFrame:
    """Per stage, over completed runs with a duration: count, min, nearest-rank
    median and 95th percentile, max and mean, all exact.  Runs are counted per
    duration first, so no task holds all runs of a stage."""
    ok = metrics.where((F.col("status") == "COMPLETED") & F.col("duration_s").isNotNull())
    counts = stage_table(ok.groupBy("stage", "duration_s").agg(F.count(F.lit(1)).alias("n")), "duration-counts")
    totals = counts.groupBy("stage").agg(
        F.sum("n").alias("runs"), F.min("duration_s").alias("min_s"), F.max("duration_s").alias("max_s"),
        (F.sum(F.col("duration_s") * F.col("n")) / F.sum("n")).alias("mean_s"),
    )
    return join_null_safe(totals, nearest_ranks(counts, "stage", "duration_s", "n", {"p50_s": 50, "p95_s": 95}), ["stage"])
