"""Raw CSV files held as one row per physical line (``file_path``,
``line_number``, ``line``).

Line 1 of each file is its header.  Parsing is done with built-in expressions
only: a trailing carriage return and the header's byte-order mark are removed,
fields are split on commas outside double quotes, quotes are undone and empty
fields become null.  Data lines meet their file's header through a join on
``file_path`` against a table with one row per file.  Every task gets that small
table, so lines of one large file stay spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.csvtext import csv_fields, strip_line, unquote_field


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_path``, ``dataset``, cleaned ``header`` text and
    the ``names`` in it, which may be quoted like any field."""
    first = lines.where(F.col("line_number") == 1).dropDuplicates(["file_path"])
    text = strip_line("line", drop_bom=True)
    return first.select(
        "file_path", "dataset", text.alias("header"), F.transform(csv_fields(text), unquote_field).alias("names")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header with a trailing CR removed; blank lines skipped.
    Adds ``text``, raw ``fields`` and ``field_count``."""
    body = lines.where(F.col("line_number") > 1).withColumn("text", strip_line("line"))
    body = body.where(F.trim("text") != "")
    return body.withColumn("fields", csv_fields("text")).withColumn(
        "field_count", F.size("fields").cast("int")
    )


def field_values(fields_col: str = "fields"):
    """The unquoted values of a fields array (empty → null)."""
    return F.transform(F.col(fields_col), unquote_field)


def with_header(body: DataFrame, heads: DataFrame) -> DataFrame:
    """Each data line with its file's header names and header field count."""
    h = heads.select("file_path", "names", F.size("names").cast("int").alias("expected_count"))
    return body.join(F.broadcast(h), "file_path", "left")


def map_by_header(parsed: DataFrame, columns: Sequence[str]) -> list:
    """Column expressions taking each of ``columns`` from the position its
    name has in the line's header, so reordered files read correctly."""
    out = []
    for c in columns:
        pos = F.array_position(F.col("names"), F.lit(c))
        out.append(F.when(pos > 0, F.try_element_at(F.col("values"), pos.cast("int"))).alias(c))
    return out


# A line whose every field is empty: only commas and empty quoted fields.
# It gives back nothing that it has taken, so lines of any length are safe.
ALL_EMPTY_PATTERN = r'^(?:"")?+(?:,(?:"")?+)*+\z'
QUARANTINE_COLUMNS = ("file_path", "line_number", "dataset", "field_count", "expected_count", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its header names, unquoted ``values`` and
    ``outcome``: 'skipped' (all fields empty), 'landed' (field count equals the
    header's) or 'quarantined'.  The all-empty test reads the text itself, so
    the field split is not repeated for it."""
    parsed = with_header(data_lines(lines), headers(lines)).withColumn("values", field_values())
    outcome = (
        F.when(F.col("text").rlike(ALL_EMPTY_PATTERN), "skipped")
        .when(F.col("field_count") == F.coalesce(F.col("expected_count"), F.lit(-1)), "landed")
        .otherwise("quarantined")
    )
    return parsed.withColumn("outcome", outcome)


def landed_rows(classified: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The landed lines as rows of ``columns``, matched by header name, and of the
    columns in ``keep``, which do not come from the file."""
    good = classified.where(F.col("outcome") == "landed")
    return good.select(*map_by_header(good, columns), *keep)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "quarantined").select(*QUARANTINE_COLUMNS)


def land_by_header(lines: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into landed rows and quarantined lines.

    Rows: data lines whose field count equals their header's, values mapped to
    ``columns`` by header name, untrimmed, empty → null; lines whose fields are
    all empty are skipped.  Quarantine: the other lines with ``file_path``,
    ``line_number``, ``dataset``, ``field_count``, ``expected_count`` and ``line``.
    Callers writing both outputs should persist :func:`classify_lines` instead.
    """
    classified = classify_lines(lines)
    return landed_rows(classified, columns), quarantined_lines(classified)


def count_mismatches(lines: DataFrame) -> DataFrame:
    """Non-blank data lines whose field count differs from their header's."""
    parsed = with_header(data_lines(lines), headers(lines))
    return parsed.where(F.col("field_count") != F.coalesce(F.col("expected_count"), F.lit(-1))).select(
        "file_path", "line_number", "dataset", "field_count", "expected_count", "line"
    )


def header_mismatches(lines: DataFrame, expected: dict[str, Sequence[str]]) -> DataFrame:
    """Files whose header differs from the expected names of their dataset;
    ``same_names`` tells a mere reordering from other differences."""
    heads = headers(lines)
    exp = F.create_map(*[x for ds, cols in expected.items() for x in (F.lit(ds), F.array(*[F.lit(c) for c in cols]))])
    want = F.element_at(exp, F.col("dataset"))
    written = F.split("header", ",", -1)  # quotes around a name count as a difference
    differs = want.isNull() | (written != want)
    same = F.coalesce(F.array_sort(written) == F.array_sort(want), F.lit(False))
    return heads.where(differs).select("file_path", "dataset", "header", same.alias("same_names"))


def positional_rows(lines: DataFrame, width: int) -> DataFrame:
    """Every non-blank line (headers included) as ``_c0 … _c<width-1>`` by position."""
    text = strip_line("line", drop_bom=True)
    t = lines.select(text.alias("text")).where(F.trim("text") != "")
    vals = t.select(F.transform(csv_fields("text"), unquote_field).alias("values"))
    return vals.select(*[F.try_element_at("values", F.lit(i + 1)).alias(f"_c{i}") for i in range(width)])
