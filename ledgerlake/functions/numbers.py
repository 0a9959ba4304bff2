"""Number parsing, rounding and display text for accounting values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading number of a text: optional spaces and sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
LEADING_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def lenient_number(text: Column, strip_commas: bool = True) -> Column:
    """Parse the leading number of ``text`` after removing thousands commas; 0 when there is none.

    With ``strip_commas=False`` a comma ends the number (``1,234.5`` reads 1),
    as a plain leading-number parse does.
    """
    cleaned = F.coalesce(text, F.lit(""))
    if strip_commas:
        cleaned = F.regexp_replace(cleaned, ",", "")
    head = F.regexp_extract(cleaned, LEADING_NUMBER, 1)
    return F.coalesce(F.nullif(head, F.lit("")).try_cast("double"), F.lit(0.0))


def starts_with_number(text: Column, strip_commas: bool = True) -> Column:
    """True when ``text`` (commas removed unless ``strip_commas`` is false) begins with a number."""
    cleaned = F.regexp_replace(text, ",", "") if strip_commas else text
    return F.coalesce(F.regexp_like(cleaned, F.lit(LEADING_NUMBER)), F.lit(False))


def lenient_money(text: Column) -> Column:
    """:func:`lenient_number` as decimal(18,2); null for amounts that are too large for it."""
    return lenient_number(text).try_cast("decimal(18,2)")


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Round halves toward positive infinity (so -2.5 gives -2)."""
    scale = 10 ** digits
    return F.floor(x * F.lit(float(scale)) + F.lit(0.5)) / F.lit(float(scale))


def safe_ratio(num: Column, den: Column, digits: int | None = None) -> Column:
    """``num / den`` when ``den`` is positive, else 0; optionally rounded half up."""
    q = num / den
    if digits is not None:
        q = round_half_up(q, digits)
    return F.when(den > 0, q).otherwise(F.lit(0.0))


def money_text(x: Column) -> Column:
    """``$`` + value scaled by size: B and M with 2 decimals, K with 1, else a grouped integer.

    The size test uses the absolute value and the sign follows the ``$``; null
    shows as ``$0``.
    """
    v = F.coalesce(x.cast("double"), F.lit(0.0))
    a = F.abs(v)
    return (F.when(a >= 1e9, F.concat(F.lit("$"), F.format_string("%.2f", v / 1e9), F.lit("B")))
            .when(a >= 1e6, F.concat(F.lit("$"), F.format_string("%.2f", v / 1e6), F.lit("M")))
            .when(a >= 1e3, F.concat(F.lit("$"), F.format_string("%.1f", v / 1e3), F.lit("K")))
            .otherwise(F.concat(F.lit("$"), F.format_number(F.floor(v + F.lit(0.5)), 0))))


def percent_text(x: Column, valid: Column) -> Column:
    """One decimal and ``%``; plain ``0%`` when ``valid`` is false."""
    return F.when(valid, F.concat(F.format_string("%.1f", x.cast("double")), F.lit("%"))).otherwise(F.lit("0%"))


def ratio_text(x: Column) -> Column:
    """The (2-decimal) ratio without trailing zeros, followed by ``x``."""
    s = F.format_string("%.2f", x.cast("double"))
    s = F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.concat(s, F.lit("x"))
