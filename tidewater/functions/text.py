"""Strict parsing of numbers and dates held as text.

Raw CSV columns arrive as strings with dirty cells (``'1,000'``, ``'N/A'``,
``'£3.10'``, ``' 12'``).  Implicit casts would either fail the job (ANSI mode)
or accept too much, so every conversion here first checks the text against
an explicit pattern and only then casts.  A cell that does not match becomes
NULL and simply does not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around a cell before it is checked.
EDGE_SPACE = "\t\n\x0B\f\r "

# Optionally signed run of decimal digits.
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
# Non-negative integer, optionally written with a trailing ".0".
COUNT_TEXT = r"^[0-9]+(\.0)?$"
# Optionally signed integer, optionally written with a trailing ".0".
SIGNED_COUNT_TEXT = r"^[+-]?[0-9]+(\.0)?$"
# Optionally signed decimal number with at most one point and some digits.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Report dates: four-digit year, two-digit month and day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Invoice timestamps such as 3/7/2023 9:05.
US_DATETIME_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

# The same two with few enough digits for exact products and sums.
SHORT_INTEGER = r"^[+-]?[0-9]{1,12}$"
SHORT_DECIMAL = r"^[+-]?([0-9]{1,8}\.?[0-9]{0,10}|\.[0-9]{1,10})$"


def trimmed(c: Column | str) -> Column:
    """The cell without surrounding white space."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(EDGE_SPACE))


def _when_matches(c: Column | str, pattern: str, cast_to: str, text: Column | None = None) -> Column:
    t = trimmed(c) if text is None else text
    return F.when(t.rlike(pattern), t.try_cast(cast_to))


def integer_text(c: Column | str, cast_to: str = "int") -> Column:
    """Signed integer text as ``cast_to``; NULL when it does not match or overflows."""
    return _when_matches(c, SIGNED_INTEGER, cast_to)


def decimal_text(c: Column | str, cast_to: str) -> Column:
    """Signed decimal text (at most one point) as ``cast_to``; otherwise NULL."""
    return _when_matches(c, DECIMAL_TEXT, cast_to)


def exact_product(whole: Column, number: Column) -> Column:
    """Trimmed whole-number text times trimmed decimal text; NULL unless both are clean.

    The product is a decimal (``exact``) where both numbers are of ordinary length.  Other
    products are the nearest double (``rest``), so that no cell is too long.
    """
    short = whole.rlike(SHORT_INTEGER) & number.rlike(SHORT_DECIMAL)
    exact = F.struct((whole.cast("decimal(12,0)") * number.cast("decimal(18,10)")).alias("exact"), F.lit(None).cast("double").alias("rest"))
    rest = F.struct(F.lit(None).cast("decimal(31,10)").alias("exact"), F.nanvl(whole.cast("double") * number.cast("double"), F.lit(0.0)).alias("rest"))
    return F.when(short, exact).when(whole.rlike(SIGNED_INTEGER) & number.rlike(DECIMAL_TEXT), rest)


def exact_sum(product: str) -> Column:
    """The sum of a column of products as a double.  Sums that are equal as numbers are equal as doubles."""
    exact, rest = F.sum(f"{product}.exact").cast("double"), F.sum(f"{product}.rest")
    return F.coalesce(exact + rest, exact, rest)


def float_text(c: Column | str) -> Column:
    """Decimal text as the nearest 32-bit float; otherwise NULL."""
    return _when_matches(c, DECIMAL_TEXT, "float")


def count_text(c: Column | str, signed: bool = False) -> Column:
    """Whole-number text such as ``'209225'`` or ``'209225.0'`` as bigint."""
    t = trimmed(c)
    digits = F.regexp_replace(t, r"\.0$", "")
    return F.when(t.rlike(SIGNED_COUNT_TEXT if signed else COUNT_TEXT), digits.try_cast("bigint"))


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL for other forms or impossible dates."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def us_datetime(c: Column | str) -> Column:
    """``M/d/yyyy H:mm`` text as a timestamp; NULL when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(US_DATETIME_TEXT), F.try_to_timestamp(col, F.lit("M/d/yyyy H:mm")))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    return F.coalesce(trimmed(c) == "", F.lit(True))
