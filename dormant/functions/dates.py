"""Month arithmetic.

Periods are ``YYYYMM`` text. For arithmetic a month is turned into an integer
index ``year * 12 + month - 1``, so that "n months back" is a subtraction and
the difference of two indexes counts calendar month boundaries (31 January to
1 February is one month).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, with the arithmetic the jobs need."""

    index: int

    @staticmethod
    def of(day: dt.date) -> "Month":
        return Month(day.year * 12 + day.month - 1)

    @staticmethod
    def parse(period: str) -> "Month":
        period = str(period).strip()
        if len(period) == 7 and period[4] == "-":
            period = period[:4] + period[5:]
        if len(period) != 6 or not period.isdigit():
            raise ValueError(f"not a YYYYMM period: {period!r}")
        return Month(int(period[:4]) * 12 + int(period[4:]) - 1)

    @property
    def year(self) -> int:
        return self.index // 12

    @property
    def month(self) -> int:
        return self.index % 12 + 1

    @property
    def period(self) -> str:
        return f"{self.year:04d}{self.month:02d}"

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.year, self.month, 1)

    def __add__(self, months: int) -> "Month":
        return Month(self.index + months)

    def __sub__(self, months: int) -> "Month":
        return Month(self.index - months)

    def __str__(self) -> str:
        return self.period


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ISO text for an ``as_of`` parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal: load timestamps carry no zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp_ntz(F.lit(text))


def ntz_micros(column: str | Column) -> Column:
    """Microseconds from 1970 to a timestamp without zone, whatever the session's zone."""
    return F.timestamp_diff("MICROSECOND", ntz(dt.date(1970, 1, 1)), F.col(column) if isinstance(column, str) else column)


def month_window(column: str | Column, first: Month, last: Month) -> Column:
    """Rows whose timestamp falls in months ``first``..``last`` inclusive.

    A range on the bare column, so Parquet statistics and partition pruning
    apply.
    """
    c = F.col(column) if isinstance(column, str) else column
    return (c >= ntz(first.first_day)) & (c < ntz((last + 1).first_day))


def month_index(column: str | Column) -> Column:
    """Month index of a date or timestamp column."""
    c = F.col(column) if isinstance(column, str) else column
    return F.year(c) * 12 + F.month(c) - 1


def month_index_of_period(column: str | Column) -> Column:
    """Month index of ``YYYYMM`` text; null for text that is not a period."""
    c = F.col(column) if isinstance(column, str) else column
    ok = c.rlike(r"^[0-9]{6}$")
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 5, 2).try_cast("int")
    return F.when(ok & month.between(1, 12), year * 12 + month - 1)


def period_of_index(column: str | Column) -> Column:
    """``YYYYMM`` text of a month index."""
    c = F.col(column) if isinstance(column, str) else column
    return F.format_string("%04d%02d", F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"))


def load_month(column: str | Column = "loaded_at") -> Column:
    """``YYYYMM`` of a load timestamp."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_format(c, "yyyyMM")
