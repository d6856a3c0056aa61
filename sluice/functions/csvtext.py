"""Splitting CSV text held in a string column, entirely with built-in expressions.

A line is split on commas that lie outside double quotes.  A quoted field may hold
commas and doubled quotes (``""`` stands for one ``"``).  The field pattern is
matched once per field after a leading comma is prepended, so every match
consumes at least that comma and empty fields are never skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its comma: runs outside quotes, quoted runs (which may hold
# commas), and a quote that nothing closes.  No part gives back what it has taken,
# so long fields need no deep matching.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'
BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(c: Column | str, drop_bom: bool | Column = False) -> Column:
    """The line without a trailing carriage return and, if asked, a leading BOM."""
    x = F.regexp_replace(_col(c), "\r\\z", "")
    bom = F.lit(drop_bom) if isinstance(drop_bom, bool) else drop_bom
    return F.when(bom, F.regexp_replace(x, "^" + BYTE_ORDER_MARK, "")).otherwise(x)


def csv_fields(c: Column | str) -> Column:
    """Raw fields of a CSV line as an array of strings (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(FIELD_PATTERN), 1)


def unquote_field(c: Column | str) -> Column:
    """Field value: surrounding quotes removed, doubled quotes undone, empty → null."""
    x = _col(c)
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.regexp_replace(F.substring(x, 2, 2147483647), '"\\z', "")
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)
    return F.when(value != "", value)
