"""Reading tables.

Readers are lazy and let Spark discover partition directories (``year=``,
``run_date=``), so a filter on a partition column prunes whole directories and a
projection reaches the Parquet scan as its read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str | list[str], format: str = "parquet") -> DataFrame:
    """A table in ``format``; partition columns come back from directory names."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.format(format).load(paths if len(paths) > 1 else paths[0])


def read_csv(
    spark: SparkSession, path: str, header: bool = True, schema: str | None = None
) -> DataFrame:
    """CSV files as strings.

    With ``header`` the first line of every file names its columns and each file
    must agree with them (``enforceSchema=false``), so a file with reordered
    columns is an error rather than silently misread.  Without a header, fields
    are ``_c0 … _cN`` by position and header lines are ordinary rows.
    """
    reader = spark.read.option("header", header).option("inferSchema", False)
    if header:
        reader = reader.option("enforceSchema", False)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def list_files(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """The files under ``path`` (recursively) as ``path, size_bytes, modified_at``.

    Uses the ``binaryFile`` source; selecting only the metadata columns prunes the
    file contents, so no data is read.  Hidden and underscore files are skipped
    by Spark's own listing.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .selectExpr("path", "length AS size_bytes", "modificationTime AS modified_at")
    )


def table_listing(spark: SparkSession, lake_root: str, tables) -> DataFrame:
    """A listing of the files of ``tables`` (paths relative to ``lake_root``) in
    the shape the layout operators read: ``path, table_path, partition,
    size_bytes, modified_at``.  ``partition`` is the directory between the table
    folder and the file (e.g. ``year=2024``), null for files at the table root."""
    from pyspark.sql import functions as F

    out = None
    for table in tables:
        files = list_files(spark, f"{lake_root.rstrip('/')}/{table}", "*")
        rel = F.regexp_extract("path", rf"/{table}/(.*)$", 1)
        part = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
        one = files.select(
            "path", F.lit(table).alias("table_path"),
            F.when(part != "", part).alias("partition"), "size_bytes", "modified_at",
        )
        out = one if out is None else out.unionByName(one)
    return out
