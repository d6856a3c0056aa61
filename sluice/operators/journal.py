"""One change over many stored tables that either happens whole or not at all.

Without a transactional table format, a job that updates Bronze, Silver and Gold in
turn can stop half way.  Here such a job first stages the new contents of every
partition it will replace and then notes all replacements in a journal.  Until the
note is written nothing has changed.  From then on ``finish`` brings the change to
its end, however often it is stopped: each replacement reads only its staged copy,
so making it twice does no harm.  Jobs call ``finish`` before they read the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.merge import NULL_PARTITION, partition_in, table_exists
from sluice.workspace import shuffles_freed

_NOTE = (
    "request string, before map<string, long>, replacements array<struct<"
    "table: string, staged: string, partition_by: string, emptied: array<string>, columns: array<string>, format: string>>"
)


#: Replaced partitions are written twice, so they are kept small.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Replacement:
    """New contents for some partitions of ``table``: the ``columns`` of the rows staged
    for it, and nothing for the partition folders named in ``emptied``."""

    table: str
    staged: str
    partition_by: str
    emptied: list[str]
    columns: list[str]
    format: str = "parquet"


def stage_partitions(rows: DataFrame, staged: str, partition_by: str, values: Sequence, mixed: bool = True) -> tuple[DataFrame, list[str]]:
    """Store the rows that partitions ``values`` will hold; returns them as stored, and
    the folder names of those partitions that will hold none.

    Rows of one partition are brought together here, once for all tables that take
    them.  Rows that mostly come from a table with these partitions are not ``mixed`` and stay put."""
    with shuffles_freed(rows.sparkSession):
        (rows.hint("rebalance", partition_by) if mixed else rows).write.option("compression", COMPRESSION).parquet(staged)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(staged)
    held = {r[0] for r in stored.select(partition_by).distinct().collect()}
    return stored, [f"{partition_by}={NULL_PARTITION if v is None else v}" for v in values if v not in held]


def replaced(current: DataFrame, partition_by: str, values: Sequence, contents: DataFrame) -> DataFrame:
    """The table as it will be once ``contents`` has replaced the partitions ``values``."""
    others = current.where(~F.coalesce(partition_in(partition_by, values), F.lit(False)))
    return others.unionByName(contents)


def _replace(spark: SparkSession, change: Replacement) -> None:
    rows = spark.read.parquet(change.staged).select(*change.columns)
    options = {"compression": COMPRESSION} if change.format == "parquet" else {"header": True}
    writer = lambda df: df.write.mode("overwrite").format(change.format).options(**options)
    writer(rows).option("partitionOverwriteMode", "dynamic").partitionBy(change.partition_by).save(change.table)
    for folder in change.emptied:
        writer(rows.drop(change.partition_by).limit(0)).save(f"{change.table}/{folder}")


class Journal:
    """The journal of the tables under one root folder.  One job writes at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.path = spark, f"{root}/_journal"

    def _write(self, notes: list[tuple]) -> None:
        # A note lost while it is written means that no replacement has begun, or that all have ended.
        self.spark.createDataFrame(notes, _NOTE).coalesce(1).write.mode("overwrite").parquet(self.path)

    def commit(self, request: str, replacements: Sequence[Replacement], before: dict[str, int] | None = None) -> None:
        """Note the whole change, then carry it out.  ``before`` is kept with the note."""
        self._write([(request, before or {}, [asdict(r) for r in replacements])])
        self.finish()

    def finish(self) -> tuple[str, dict[str, int]] | None:
        """Carry out a change that was noted but not ended; returns its request and ``before``."""
        if not table_exists(self.spark, self.path):
            return None
        for note in self.spark.read.schema(_NOTE).parquet(self.path).collect():
            for replacement in note["replacements"]:
                _replace(self.spark, Replacement(**replacement.asDict()))
            self._write([])
            return note["request"], note["before"]
        return None
