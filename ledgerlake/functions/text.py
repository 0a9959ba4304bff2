"""Text expressions with the null rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """``first + ' ' + last``, null when either part is null (like SQL ``||``)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def full_name_or_blank(first: str = "first_name", last: str = "last_name") -> Column:
    """``first + ' ' + last`` with a missing part written as empty text."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


def contains_ci(col: Column, term: str) -> Column:
    """Case-insensitive substring test; null text never matches."""
    return F.coalesce(F.lower(col).contains(term.lower()), F.lit(False))
