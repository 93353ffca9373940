"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark SQL functions, so it
runs inside whole-stage code generation. Divisions use ``try_divide`` so the
expressions behave the same with and without ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wire date: YYYY-MM-DD with an optional time of day after a space or 'T', and nothing else.
WIRE_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing in the source data; Spark treats NaN as a value."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def parse_bar_date(c: str | Column) -> Column:
    """A CSV trading day: strictly ``YYYY-MM-DD``; anything else is null."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


def parse_wire_date(c: str | Column) -> Column:
    """A message date: ``YYYY-MM-DD`` with an optional time part; else null."""
    c = col(c)
    return F.when(c.rlike(WIRE_DATE_PATTERN),
                  F.try_to_date(c.substr(1, 10), "yyyy-MM-dd"))


def is_bad_wire_date(c: str | Column) -> Column:
    """True when a date string is present but does not parse."""
    c = col(c)
    return c.isNotNull() & parse_wire_date(c).isNull()


def format_wire_date(c: str | Column) -> Column:
    """The wire form of a trading day, ``YYYY-MM-DD 00:00:00``."""
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")


def normalise_file_path(c: str | Column) -> Column:
    """Turn a file URI reported by a scan into a plain, decoded path.

    Scans report ``file:/dir/A%23B.csv``; percent-decoding must keep a
    literal ``+`` (it is not an encoded space in a path).
    """
    c = F.regexp_replace(col(c), r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "")
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _name_in_folder(path: Column, folder: str) -> Column:
    prefix = folder.rstrip("/") + "/"
    return path.substr(F.lit(len(prefix) + 1), F.length(path))


def is_main_file(path: str | Column, folder: str, suffix: str = ".csv") -> Column:
    """A file directly in ``folder`` (not in a sub-folder) ending in ``suffix``.

    The suffix match is case-sensitive, so ``X.CSV`` and ``X.csv.bak`` are
    not main files.
    """
    path = col(path)
    prefix = folder.rstrip("/") + "/"
    name = _name_in_folder(path, folder)
    return (path.startswith(prefix) & ~name.contains("/") & name.endswith(suffix)
            & (F.length(name) > len(suffix)))


def ticker_from_path(path: str | Column, folder: str, suffix: str = ".csv") -> Column:
    """The file's base name without ``suffix``; other dots, '#' and '+' stay."""
    name = _name_in_folder(col(path), folder)
    return name.substr(F.lit(1), F.length(name) - len(suffix))


def whole_volume(c: str | Column) -> Column:
    """Truncate a volume toward zero to whole shares (0.5 becomes 0)."""
    return col(c).try_cast("long")


def has_fraction(c: str | Column) -> Column:
    """True when a number is not whole (the remainder modulo 1 is not 0)."""
    return (col(c) % 1) != 0


def volatility(high: str | Column = "high", low: str | Column = "low") -> Column:
    """Intraday range relative to the low: ``(high - low) / low``."""
    return F.try_divide(col(high) - col(low), col(low))


def ratio(num: str | Column, den: str | Column) -> Column:
    return F.try_divide(col(num), col(den))


# Amounts below this are summed exactly: 18 decimals, and 20 digits for the sum.
EXACT_BELOW = 1e9


def exact_part(c: str | Column) -> Column:
    """A number as a decimal, whose sums are the same in any order; null if it is too large."""
    c = col(c)
    return F.when(F.abs(c) < EXACT_BELOW, c.cast("decimal(38,18)"))


def large_part(c: str | Column) -> Column:
    """The number itself if ``exact_part`` leaves it out."""
    c = col(c)
    return F.when(F.abs(c) >= EXACT_BELOW, c)


def sum_of_parts(exact: str | Column, large: str | Column) -> Column:
    """The sum of numbers from the sums of their two parts; 0 without any."""
    return F.coalesce(col(exact).cast("double"), F.lit(0.0)) + F.coalesce(col(large), F.lit(0.0))


def trend(last_price: str | Column, avg_price: str | Column) -> Column:
    """Last price over the mean price; 1.0 when the mean is not above 0."""
    avg = col(avg_price)
    return F.when(avg > 0, F.try_divide(col(last_price), avg)).otherwise(F.lit(1.0))


def trend_label(trend_value: str | Column) -> Column:
    return F.when(col(trend_value) > 1.0, F.lit("UP")).otherwise(F.lit("DOWN"))


def signal_label(prediction: str | Column) -> Column:
    return F.when(col(prediction) == 1, F.lit("UP")).otherwise(F.lit("DOWN"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round for display on the wire (half-even on the decimal value)."""
    return F.bround(col(c), digits)


def all_not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
