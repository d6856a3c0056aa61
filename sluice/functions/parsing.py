"""Typing of raw CSV text.

Raw layers keep every field as the text that arrived.  These expressions turn
that text into typed values without ever raising: text that is not a value of
the wanted type is *missing* (null), and the caller decides the default.  The
patterns are anchored with ``\\z`` so a trailing line break never sneaks in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Accepted number text after trimming spaces: optional sign, digits, optional
# fraction, optional exponent ("12", "-25.50", "1.5E3").  "NaN", "1,234.56",
# "12,50", "€40" and the empty string are not numbers.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Accepted integer text after trimming spaces: optional sign and digits ("42.0" is not).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Strict calendar date text: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Spaces, tabs and line breaks around a category are not part of it.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trimmed(c: Column | str) -> Column:
    """Text without white space at its ends, tabs and line breaks included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Double value of number text, null for anything else."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """32-bit integer value of integer text, null for anything else or overflow."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_date(c: Column | str) -> Column:
    """Date of strict ``yyyy-MM-dd`` text naming a real calendar day, else null."""
    x = _col(c)
    return F.when(x.rlike(ISO_DATE_PATTERN), F.try_to_date(x, "yyyy-MM-dd"))


_PARSERS = {"double": parse_number, "int": parse_integer, "date": parse_date}


def cast_or(c: Column | str, kind: str, default=None) -> Column:
    """Typed value of ``c`` (``kind`` is 'double', 'int' or 'date'), or ``default``."""
    value = _PARSERS[kind](c)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(kind))


def yes_no_flag(c: Column | str) -> Column:
    """1 for 'yes', 0 for 'no' (case ignored, no trimming), -1 for anything else."""
    low = F.lower(_col(c))
    return (
        F.when(low == "yes", F.lit(1))
        .when(low == "no", F.lit(0))
        .otherwise(F.lit(-1))
        .cast("int")
    )


#: Leaves ten digits for sums, so that they can't overflow.
_CENTS = "decimal(28,2)"


def exact_add(a: Column, b: Column) -> Column:
    """``a + b`` for two money totals, by the same rule as ``exact_sum``."""
    x, y = a.try_cast(_CENTS), b.try_cast(_CENTS)
    fit = F.coalesce((x.cast("double") == a) & (y.cast("double") == b), F.lit(False))
    return F.when(fit, (x + y).cast("double")).otherwise(a + b)


def money_parts(c: Column | str) -> tuple[Column, Column]:
    """A money value as a decimal of two places if that holds it unchanged, else as the
    double it is; the other part is null."""
    x = _col(c)
    cents = x.try_cast(_CENTS)
    fits = F.coalesce(cents.cast("double") == x, F.lit(False))
    return F.when(fits, cents), F.when(~fits, x)


def exact_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of a money column as a double, in a group or over a window.

    Doubles summed in a different order give different last bits, so totals would
    change with partitioning.  Values that a decimal of two places holds unchanged are
    therefore summed exactly; the others (finer than a cent, or huge) are summed as
    doubles and added.  No value is rounded or left out.
    """
    exact, rest = (F.sum(part) for part in money_parts(c))
    if over is not None:
        exact, rest = exact.over(over), rest.over(over)
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)
