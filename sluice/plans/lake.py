"""A stored lake that follows its deliveries: land a day, withdraw a day, erase a client,
thin out old landed rows.

Each job works out which keys the change touches, stores the old and new Silver row
of each key whose row changes, and from these finds the partitions to replace in the
enriched table, the mart and the Gold grains.  Periods that the change leaves alone
keep their files.  All replacements go through one journal, so a job that stops is
finished by the next one, and the lake always equals a full build from its Bronze rows.

Layout under the root: ``bronze/<dataset>`` by ``run_date``; ``silver/transactions``,
``silver/clients``, ``silver/joined`` and ``gold/transactions_mart`` by ``year``;
``gold/aggregates/<level>`` and its CSV copy ``gold/exports/<level>_csv`` by ``part``:
the month for daily totals, the stored year for the others.  Staged copies stay under
``_work`` and can go once no job is running.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.calendar import iso_week
from sluice.operators.aggregates import GRAIN_KEYS, LEVELS, as_levelled, period_totals
from sluice.operators.journal import COMPRESSION, Journal, Replacement, replaced, stage_partitions
from sluice.operators.merge import partition_in
from sluice.plans import banking as B
from sluice.sources.sinks import write_table

_SPACES = " \t\n\x0b\x0c\r"
_MEASURES = "nb_transactions long, total_amount double, high_value_count long"
_GRAINS = {
    "daily": f"transaction_date date, {_MEASURES}, part string",
    "weekly": f"year int, week int, {_MEASURES}, part string",
    "monthly": f"year int, month int, {_MEASURES}, part string",
}


@dataclass(frozen=True)
class Dataset:
    """What the jobs need to know of a delivered dataset."""

    key: str
    fields: tuple[str, ...]
    silver_columns: tuple[str, ...]
    conform: Callable[[DataFrame], DataFrame]
    latest: Callable[[DataFrame], DataFrame]


DATASETS = {
    "transactions": Dataset("transaction_id", B.TRANSACTION_FIELDS, B.SILVER_TRANSACTION_COLUMNS, B.conform_transactions, B.latest_transactions),
    "clients": Dataset("client_id", B.CLIENT_FIELDS, B.SILVER_CLIENT_COLUMNS, B.conform_clients, B.latest_clients),
}


def _same(a: DataFrame, b: DataFrame, columns) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in columns])


def _among(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose values stand in ``keys`` (null equals null), or the others."""
    keys = keys.distinct()
    return df.join(keys, _same(df, keys, keys.columns), how)


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of the two tables has; repeated rows count."""
    return old.exceptAll(new).unionByName(new.exceptAll(old))


def _values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column; there are no more than partitions."""
    return [r[0] for r in df.select(column).distinct().collect()]


class Lake:
    """The tables under ``root``; every job first finishes one that was stopped."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.journal = Journal(spark, self.root)

    # --- reading -------------------------------------------------------------

    def bronze(self, dataset: str) -> DataFrame:
        fields = DATASETS[dataset].fields
        schema = ", ".join(f"`{c}` string" for c in fields) + ", run_date date"
        return self.spark.read.schema(schema).parquet(f"{self.root}/bronze/{dataset}").select(*fields, "run_date")

    def silver(self, dataset: str) -> DataFrame:
        spec = DATASETS[dataset]
        schema = spec.conform(self.bronze(dataset)).schema
        return self.spark.read.schema(schema).parquet(f"{self.root}/silver/{dataset}").select(*spec.silver_columns)

    def enriched(self) -> DataFrame:
        schema = B.enrich_transactions(self.silver("transactions"), self.silver("clients")).schema
        return self.spark.read.schema(schema).parquet(f"{self.root}/silver/joined").select(*B.ENRICHED_COLUMNS)

    def mart(self) -> DataFrame:
        schema = B.transactions_mart(self.enriched()).schema
        return self.spark.read.schema(schema).parquet(f"{self.root}/gold/transactions_mart").select(*B.MART_COLUMNS)

    def grain(self, level: str, exported: bool = False) -> DataFrame:
        """A Gold grain with its ``part``, as stored or as exported to CSV."""
        if exported:
            return self.spark.read.schema(_GRAINS[level]).option("header", True).csv(f"{self.root}/gold/exports/{level}_csv")
        return self.spark.read.schema(_GRAINS[level]).parquet(f"{self.root}/gold/aggregates/{level}")

    def totals(self) -> DataFrame:
        """The three grains in one table, told apart by ``level``."""
        return reduce(DataFrame.unionByName, [as_levelled(self.grain(level).drop("part"), level) for level in LEVELS])

    def tables(self) -> dict[str, DataFrame]:
        """Every table that holds rows of clients."""
        return {
            "bronze_transactions": self.bronze("transactions"), "bronze_clients": self.bronze("clients"),
            "silver_transactions": self.silver("transactions"), "silver_clients": self.silver("clients"),
            "enriched": self.enriched(), "mart": self.mart(),
        }

    # --- jobs ----------------------------------------------------------------

    def build(self, transactions: DataFrame, clients: DataFrame) -> None:
        """Replace the whole lake with one built from these landed rows."""
        for name, rows in (("transactions", transactions), ("clients", clients)):
            # Landed rows lie together by day as a rule, so they are written where they are read.
            write_table(rows.select(*DATASETS[name].fields, "run_date"), f"{self.root}/bronze/{name}", ["run_date"], rebalance=False, compression=COMPRESSION)
            write_table(DATASETS[name].latest(DATASETS[name].conform(self.bronze(name))), f"{self.root}/silver/{name}", ["year"], compression=COMPRESSION)
        enriched = B.enrich_transactions(self.silver("transactions"), self.silver("clients"))
        write_table(enriched, f"{self.root}/silver/joined", ["year"], compression=COMPRESSION)
        write_table(B.transactions_mart(self.enriched()), f"{self.root}/gold/transactions_mart", ["year"], rebalance=False, compression=COMPRESSION)  # stored by year already
        for level in LEVELS:
            write_table(_grain(B.flag_transactions(self.silver("transactions")), level), f"{self.root}/gold/aggregates/{level}", ["part"])
            self.grain(level).write.mode("overwrite").partitionBy("part").option("header", True).csv(f"{self.root}/gold/exports/{level}_csv")

    def land(self, day: dt.date, transactions: DataFrame, clients: DataFrame) -> bool:
        """Land a day's rows in place of those it had; returns whether anything changed."""
        self.journal.finish()
        changes = {}
        for name, rows in (("transactions", transactions), ("clients", clients)):
            rows, there = rows.select(*DATASETS[name].fields, "run_date"), self._of_days(name, [day])
            changes[name] = [day], rows, there.exceptAll(rows), rows.exceptAll(there)
        return self._change(f"land {day}", changes)

    def withdraw(self, day: dt.date) -> bool:
        """Make the lake as if ``day`` had never landed; returns whether anything changed.

        Raises, with nothing changed, if a Silver table would be left without rows.
        """
        self.journal.finish()
        changes = {}
        for name in DATASETS:
            none = self.bronze(name).limit(0)
            changes[name] = [day], none, self._of_days(name, [day]), none
        return self._change(f"withdraw {day}", changes)

    def erase(self, client_id: str) -> DataFrame:
        """Remove every row of a client, also under ids with white space around them.

        Returns ``table_name, rows_before, rows_after`` for each table that holds rows of
        clients.  Finishing a stopped erasure gives the counts from before it began.
        """
        request, before = f"erase {client_id}", None
        if (finished := self.journal.finish()) and finished[0] == request:
            before = finished[1]
        else:
            before = {name: table.count() for name, table in self.tables().items()}
            theirs = F.btrim(F.col("client_id"), F.lit(_SPACES)).eqNullSafe(client_id)
            changes = {}
            for name in DATASETS:
                days = _values(self.bronze(name).where(theirs), "run_date")
                there = self._of_days(name, days)
                changes[name] = days, there.where(~theirs), there.where(theirs), there.limit(0)
            self._change(request, changes, before, may_empty=True)
        rows = [(name, before[name], table.count()) for name, table in self.tables().items()]
        return self.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")

    def expire(self, keep: int = 2) -> bool:
        """Thin out the landed transactions of all but the ``keep`` newest days; returns
        whether any row went.

        Of all older rows together, each transaction keeps the one that Silver would take
        from them.  So Silver stays as it is, also if newer days are withdrawn later.  An
        older day can no longer be withdrawn as if it had never landed.  Only keys that
        repeat among the older rows are sorted, and only days that lose rows are rewritten.
        """
        self.journal.finish()
        if keep < 1:
            raise ValueError("at least the newest day is kept")
        work = f"{self.root}/_work/{uuid.uuid4().hex[:12]}"
        spec, bronze = DATASETS["transactions"], self.bronze("transactions")
        newest = sorted(_values(bronze, "run_date"))[-keep:]
        older = bronze.where(~partition_in("run_date", newest))
        repeated = older.groupBy(spec.key).agg(F.count("*").alias("n")).where("n > 1").select(spec.key)

        def stored(rows: DataFrame, name: str) -> DataFrame:
            rows.write.parquet(f"{work}/{name}")
            return self.spark.read.schema(bronze.schema).parquet(f"{work}/{name}")

        rivals = stored(_among(older, repeated), "rivals")
        winners = stored(B.latest_landed(rivals), "winners")
        per_day = lambda rows: rows.groupBy("run_date").agg(F.count("*").alias("n"))
        days = _values(per_day(rivals).exceptAll(per_day(winners)), "run_date")
        if not days:
            return False
        there = partition_in("run_date", days)
        after = _among(older.where(there), winners.select(spec.key), "left_anti").unionByName(winners.where(there))
        _, emptied = stage_partitions(after, f"{work}/bronze", "run_date", days)
        change = Replacement(f"{self.root}/bronze/transactions", f"{work}/bronze", "run_date", emptied, after.columns)
        self.journal.commit(f"expire all but {keep}", [change])
        return True

    # --- working out a change ------------------------------------------------

    def _of_days(self, name: str, days: list[dt.date]) -> DataFrame:
        return self.bronze(name).where(partition_in("run_date", days))

    def _change(self, request: str, changes: dict, before: dict[str, int] | None = None, may_empty: bool = False) -> bool:
        """Give days of Bronze new rows and bring all later tables up to date.

        ``changes`` has for each dataset the days, the rows they will hold, and which
        rows go and come with that."""
        work = f"{self.root}/_work/{uuid.uuid4().hex[:12]}"
        replacements: list[Replacement] = []

        def replace(table: str, rows: DataFrame, partition_by: str, values: list, copies: tuple = (), mixed: bool = False) -> DataFrame:
            """Stage new contents of some partitions, also for tables with some of the columns."""
            staged = f"{work}/{table.replace('/', '-')}"
            stored, emptied = stage_partitions(rows, staged, partition_by, values, mixed)
            for path, columns, kind in ((table, rows.columns, "parquet"), *copies):
                replacements.append(Replacement(f"{self.root}/{path}", staged, partition_by, emptied, list(columns), kind))
            return stored

        silver, moved = {}, {}
        for name, change in changes.items():
            silver[name], moved[name] = self._change_silver(name, *change, work, replace)
            if moved[name] is not None and not may_empty and silver[name].isEmpty():
                raise ValueError(f"{request}: silver {name} would be left without rows; nothing is changed")
        if not replacements:
            return False
        self._change_enriched(silver, moved, work, replace)
        if moved["transactions"] is not None:
            self._change_totals(silver["transactions"], moved["transactions"], replace)
        self.journal.commit(request, replacements, before)
        return True

    def _stored(self, rows: DataFrame, path: str) -> DataFrame:
        """``rows`` written once.  Their true size is then known, so that few keys are sent to
        the rows of a large table and not the other way round."""
        rows.write.mode("ignore").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _replaced_keys(self, name: str, moved: DataFrame, work: str) -> DataFrame:
        """The keys whose stored row goes or changes."""
        return self._stored(moved.where("NOT is_new").select(DATASETS[name].key).distinct(), f"{work}/replaced-{name}")

    def _change_silver(
        self, name: str, days: list, rows: DataFrame, gone: DataFrame, new: DataFrame, work: str, replace: Callable
    ) -> tuple[DataFrame, DataFrame | None]:
        """Silver as it will be, and the old and new row of every key whose row changes
        (``None`` if the days already hold these rows)."""
        spec, bronze, silver = DATASETS[name], self.bronze(name), self.silver(name)
        nothing_gone = gone.isEmpty()
        if nothing_gone and new.isEmpty():
            return silver, None
        rows = replace(f"bronze/{name}", rows, "run_date", days)
        keys = gone.unionByName(new).select(spec.key)
        # Whole rows are looked up only for keys that are there, which the key column alone tells.
        old = _among(silver, self._stored(_among(silver.select(spec.key), keys).distinct(), f"{work}/known-{name}"))
        if nothing_gone:  # the stored winners stand for all earlier days
            rivals = old.unionByName(spec.conform(new))
        else:
            # Most keys have no other landed row.  Those that do are found by the key column
            # alone, so that whole rows are looked up for few keys.
            left = replaced(bronze, "run_date", days, rows)
            shared = self._stored(_among(left.select(spec.key), keys).distinct(), f"{work}/shared-{name}")
            rivals = spec.conform(_among(left, shared))
        winners = spec.latest(rivals)
        sides = old.withColumn("is_new", F.lit(False)).unionByName(winners.withColumn("is_new", F.lit(True)))
        changed = sides.groupBy(*spec.silver_columns).agg(F.count("*").alias("n"), F.max("is_new").alias("is_new")).where("n = 1").drop("n")
        moved = self._stored(changed, f"{work}/changed-{name}")
        years = _values(moved, "year")
        if years:
            others = _among(silver.where(partition_in("year", years)), self._replaced_keys(name, moved, work), "left_anti")
            after = others.unionByName(moved.where("is_new").drop("is_new").hint("rebalance", "year"))
            silver = replaced(silver, "year", years, replace(f"silver/{name}", after, "year", years))
        return silver, moved

    def _change_enriched(self, silver: dict, moved: dict, work: str, replace: Callable) -> None:
        """Join changed transactions, and those of changed clients, anew.  The other rows of
        their years stay as they are stored."""
        tx, stored = silver["transactions"], self.enriched()
        years: set = set()
        fresh = tx.limit(0)
        if moved["transactions"] is not None:
            years |= set(_values(moved["transactions"], "year"))
            fresh = moved["transactions"].where("is_new").select(*tx.columns)
            stored = _among(stored, self._replaced_keys("transactions", moved["transactions"], work), "left_anti")
        if moved["clients"] is not None:
            seen = moved["clients"].select("client_id", "contact", "created_at", "loan_flag", "is_new")
            differing = _differences(seen.where("is_new").drop("is_new"), seen.where("NOT is_new").drop("is_new")).select("client_id")
            clients = self._stored(differing.where("client_id IS NOT NULL").distinct(), f"{work}/clients-changed")
            theirs = self._stored(_among(tx, clients), f"{work}/transactions-of-clients")
            years |= set(_values(theirs, "year"))
            fresh = _among(fresh, clients, "left_anti").unionByName(theirs)
            stored = _among(stored, clients, "left_anti")
        if years:
            rows = B.enrich_transactions(fresh, silver["clients"]).hint("rebalance", "year")
            after = stored.where(partition_in("year", list(years))).unionByName(rows)
            replace("silver/joined", after, "year", list(years), (("gold/transactions_mart", B.MART_COLUMNS, "parquet"),))

    def _change_totals(self, transactions: DataFrame, moved: DataFrame, replace: Callable) -> None:
        """The parts of each grain that hold a period whose totals change."""
        periods = _with_periods(moved).select("transaction_date", "year", "week", "month").distinct()
        years = partition_in("year", _values(moved, "year"))
        flagged = _with_periods(B.flag_transactions(transactions))
        for level in LEVELS:
            keys = periods.select(*GRAIN_KEYS[level])
            rows = flagged if level == "daily" else flagged.where(years)
            fresh = _grain(_among(rows, keys), level)
            stored = self.grain(level).select(*fresh.columns)
            parts = _values(_differences(_among(stored, keys), fresh), "part")
            if parts:
                there = partition_in("part", parts)
                after = _among(stored.where(there), keys, "left_anti").unionByName(fresh.where(there))
                replace(f"gold/aggregates/{level}", after, "part", parts, mixed=True, copies=((f"gold/exports/{level}_csv", after.columns, "csv"),))


def _with_periods(df: DataFrame) -> DataFrame:
    return df.withColumns({"week": iso_week("transaction_date"), "month": F.month("transaction_date").cast("int")})


def _grain(flagged: DataFrame, level: str) -> DataFrame:
    """The totals of one grain with the ``part`` that each period is stored in."""
    part = F.date_format("transaction_date", "yyyy-MM") if level == "daily" else F.col("year").cast("string")
    return period_totals(flagged, level, B.period_measures()).withColumn("part", part)
