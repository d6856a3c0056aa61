"""Reading daily snapshots whose source changed its columns over time."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructType

from sluice.sources.tables import list_files

#: Types that widen into any later one of the same row without changing a value.
_WIDENING = ((ByteType(), ShortType(), IntegerType(), LongType()), (FloatType(), DoubleType()))


def _fits(stored: DataType, wanted: DataType) -> bool:
    return stored == wanted or any(
        stored in row and wanted in row and row.index(stored) <= row.index(wanted) for row in _WIDENING
    )


def read_snapshots(spark: SparkSession, path: str, schema: StructType, day: str = "run_date") -> DataFrame:
    """All snapshots under ``<path>/<day>=...`` as one table with the columns of ``schema``.

    Columns are matched by name, whatever their case and order; one that a day lacks is
    null there, and one that ``schema`` lacks is left out.  Smaller integers and floats are
    widened.  Any other difference in type raises an error that names column and day,
    before a row is read.  Days of the same form are read in one scan.
    """
    folder = F.regexp_extract("path", rf"/({day}=[^/]+)/", 1)
    days = sorted(r[0] for r in list_files(spark, path).select(folder).distinct().collect())
    forms = defaultdict(list)
    for name in days:
        stored = spark.read.parquet(f"{path}/{name}").schema
        by_name = {f.name.lower(): f for f in stored}
        for field in schema:
            other = by_name.get(field.name.lower())
            if other is not None and not _fits(other.dataType, field.dataType):
                kinds = f"{other.dataType.simpleString()}, not {field.dataType.simpleString()}"
                raise ValueError(f"column {field.name} of {name} is {kinds}")
        forms[stored.json()].append(f"{path}/{name}")

    def conformed(paths: list[str]) -> DataFrame:
        table = spark.read.option("basePath", path).parquet(*paths)
        there = {c.lower(): c for c in table.columns}
        return table.select(*[
            (F.col(f"`{there[f.name.lower()]}`") if f.name.lower() in there else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema
        ])

    if not forms:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.union, map(conformed, forms.values()))
