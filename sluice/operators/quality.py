"""Data-quality rules, evaluated together in one pass over a table.

A rule yields one report row: ``check_name``, ``status`` ('PASS'/'FAIL'),
``metric_value`` (double) and the quoted ``threshold`` label.  Row rules count
matching rows; a rule whose predicate is null for a row does not match it.  A
uniqueness rule counts key values seen on more than one row.

The whole suite costs one scan and one shuffle: rows are first counted per key
(partial aggregation combines a hot key on the map side), then folded into a
single row from which every metric is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    ``kind`` is 'rows' (table must not be empty), 'violations' (no row may
    match ``predicate``), 'ratio' (matching share at most ``limit``) or
    'unique' (no value of ``keys`` on two rows).
    """

    name: str
    kind: str
    threshold: str
    predicate: Column | None = None
    limit: float | None = None
    keys: tuple[str, ...] = field(default_factory=tuple)


def not_empty(name: str = "dataset_not_empty") -> Rule:
    return Rule(name, "rows", "> 0")


def not_null(col: str, name: str | None = None) -> Rule:
    return Rule(name or f"{col}_not_null", "violations", "0", F.col(col).isNull())


def non_negative(col: str, name: str | None = None) -> Rule:
    return Rule(name or f"{col}_positive", "violations", "0", F.col(col) < 0)


def year_matches(date_col: str, year_col: str, name: str = "year_consistency") -> Rule:
    return Rule(name, "violations", "0", F.year(F.col(date_col)) != F.col(year_col))


def predicate_rule(name: str, predicate: Column) -> Rule:
    """A caller-supplied row rule: rows where ``predicate`` is true are violations."""
    return Rule(name, "violations", "0", predicate)


def unique(keys: Sequence[str], name: str | None = None) -> Rule:
    return Rule(name or f"{'_'.join(keys)}_unique", "unique", "0", keys=tuple(keys))


def max_ratio(predicate: Column, limit: float, name: str, label: str | None = None) -> Rule:
    return Rule(name, "ratio", label or f"<= {limit:.2f}", predicate, limit)


def violations(df: DataFrame, rules: Sequence[Rule], cols: Sequence[str]) -> DataFrame:
    """Rows breaking each row rule, one output row per (row, rule), in one scan."""
    row_rules = [r for r in rules if r.kind == "violations"]
    broken = F.array_compact(
        F.array(*[F.when(r.predicate, F.lit(r.name)) for r in row_rules])
    )
    return df.select(F.explode(broken).alias("check_name"), *cols)


def rows_per_key(df: DataFrame, key_sets: Sequence[Sequence[str]], measures: dict[str, Column] | None = None) -> DataFrame:
    """The ``rows`` of every key value, and ``measures`` over them, for several keys in
    one scan and one shuffle.  ``key_set`` is the place of the key in ``key_sets``; columns
    outside that key are null.  Null is a key value."""
    columns = list(dict.fromkeys(c for keys in key_sets for c in keys))
    aggregates = [F.count(F.lit(1)).alias("rows"), *[m.alias(n) for n, m in (measures or {}).items()]]
    if len(key_sets) == 1:
        return df.groupBy(*columns).agg(F.lit(0).alias("key_set"), *aggregates)
    # grouping_id has a bit for each column, the first one highest: 1 if it is not grouped by.
    bits = [sum(1 << k for k, c in enumerate(reversed(columns)) if c not in keys) for keys in key_sets]
    which = F.array_position(F.array(*map(F.lit, bits)), F.grouping_id().cast("int")).cast("int") - 1
    return df.groupingSets([list(keys) for keys in key_sets], *columns).agg(which.alias("key_set"), *aggregates)


def run_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` on ``df``: one row per rule, in rule order.

    Uniqueness rules may name different keys; all are counted in the same scan."""
    key_sets = list(dict.fromkeys(r.keys for r in rules if r.kind == "unique"))
    parts = {f"__m{i}": r.predicate for i, r in enumerate(rules) if r.predicate is not None}

    if key_sets:
        columns = dict.fromkeys(c for keys in key_sets for c in keys)
        checked = df.select(*columns, *[p.alias(n) for n, p in parts.items()])
        per_key = rows_per_key(checked, key_sets, {n: F.count_if(F.col(n)) for n in parts})
        once = F.col("key_set") == 0  # every row is counted under each set of keys
        folded = per_key.agg(
            F.sum(F.when(once, F.col("rows"))).alias("__rows"),
            *[F.count_if((F.col("key_set") == k) & (F.col("rows") > 1)).alias(f"__dups{k}") for k in range(len(key_sets))],
            *[F.sum(F.when(once, F.col(n))).alias(n) for n in parts],
        )
    else:
        folded = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(p).alias(n) for n, p in parts.items()])
    rows = F.coalesce(F.col("__rows"), F.lit(0))

    entries = []
    for i, r in enumerate(rules):
        m = F.coalesce(F.col(f"__m{i}"), F.lit(0)) if r.predicate is not None else None
        if r.kind == "rows":
            metric, ok = rows.cast("double"), rows > 0
        elif r.kind == "violations":
            metric, ok = m.cast("double"), m == 0
        elif r.kind == "unique":
            dups = F.coalesce(F.col(f"__dups{key_sets.index(r.keys)}"), F.lit(0))
            metric, ok = dups.cast("double"), dups == 0
        elif r.kind == "ratio":
            ratio = F.try_divide(m.cast("double"), rows.cast("double"))
            metric, ok = F.round(ratio, 4), F.coalesce(ratio <= F.lit(r.limit), F.lit(False))
        else:
            raise ValueError(f"unknown rule kind {r.kind!r}")
        entries.append(
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(r.name).alias("check_name"),
                F.when(ok, "PASS").otherwise("FAIL").alias("status"),
                metric.alias("metric_value"),
                F.lit(r.threshold).alias("threshold"),
            )
        )
    return folded.select(F.inline(F.array(*entries))).drop("ordinal")


def stamp_report(report: DataFrame, run_at) -> DataFrame:
    """Add ``run_id`` (``yyyyMMdd_HHmmss`` of the run time) and ``timestamp``."""
    ts = F.lit(run_at).cast("timestamp")
    return report.select(
        F.date_format(ts, "yyyyMMdd_HHmmss").alias("run_id"),
        "check_name",
        "status",
        "metric_value",
        "threshold",
        ts.alias("timestamp"),
    )


def all_passed(report: DataFrame) -> bool:
    """True when every rule in the report passed (a small action on the report)."""
    return report.where(F.col("status") != "PASS").isEmpty()


def require_rows(df: DataFrame, name: str) -> None:
    """Stop before a write when ``df`` is empty."""
    if df.isEmpty():
        raise ValueError(f"{name}: the result is empty; nothing is written")
