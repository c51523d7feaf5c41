"""Text flags read from the profile snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spellings the source system writes for "yes"; matched exactly, no trimming.
YES_SPELLINGS = ("Si", "SI", "si", "1")

# Alert texts are flagged when, stripped and lower-cased, they start with this.
ALERT_PREFIX = "con alerta"


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip_edges(column: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(column), r"^\s+|\s+$", "")


def parse_yes_no(column: str | Column, yes: Iterable[str] = YES_SPELLINGS) -> Column:
    """True for an accepted "yes" spelling; everything else, null included, is false."""
    return F.coalesce(_col(column).isin(list(yes)), F.lit(False))


def second_dot_field(column: str | Column) -> Column:
    """Text between the first and second dot, stripped; null without a dot.

    ``'3. High'`` and ``'3. High. Reviewed'`` give ``'High'``; ``'Medium'`` gives null.
    """
    return strip_edges(F.get(F.split(_col(column), r"\.", -1), 1))


def is_alert(column: str | Column, prefix: str = ALERT_PREFIX) -> Column:
    """1 when the stripped, lower-cased text starts with the alert prefix, else 0."""
    flagged = F.lower(strip_edges(_col(column))).startswith(prefix)
    return F.coalesce(flagged, F.lit(False)).cast("int")
