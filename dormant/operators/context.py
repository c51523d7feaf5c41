"""The context of one scoring period: sources, ``as_of``, population and resolved months.

Every extract of a period shares the same population and the same resolved
load months, so they are computed once here and reused.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from dormant.functions.dates import Month, as_date
from dormant.operators.population import (
    inactive_population,
    population_keys,
    require_rows,
)
from dormant.operators.snapshots import SOURCE_GROUPS, resolve_partition
from dormant.sources.tables import Sources


class PeriodContext:
    """Inputs shared by the extracts and features of one period."""

    def __init__(
        self,
        sources: Sources,
        as_of: dt.date | str,
        threshold: float = 0.9,
        max_steps_back: int = 2,
    ) -> None:
        self.sources = sources
        self.as_of = as_of_date = as_date(as_of)
        self.month = Month.of(as_of_date)
        self.threshold = threshold
        self.max_steps_back = max_steps_back
        self._resolved: dict[str, Month] = {}

    @property
    def period(self) -> str:
        return self.month.period

    @cached_property
    def population(self) -> DataFrame:
        """Inactive population of the period; an empty one is an error."""
        pop = inactive_population(self.sources, self.as_of).persist(StorageLevel.MEMORY_AND_DISK)
        return require_rows(pop, f"inactive population of {self.period}")

    @cached_property
    def keys(self) -> DataFrame:
        """Distinct (period, member) of the population."""
        return population_keys(self.population).persist(StorageLevel.MEMORY_AND_DISK)

    def resolve(self, *groups: str) -> None:
        """Resolve the load months of source groups that aren't resolved yet, in one job."""
        missing = {group: SOURCE_GROUPS[group] for group in groups if group not in self._resolved}
        if missing:
            self._resolved |= resolve_partition(
                self.sources, self.month - 1, self.threshold, self.max_steps_back, missing
            )

    def resolved(self, group: str) -> Month:
        """Resolved load month of a source group, checked from the month before ``as_of``.

        Only the group's own tables are read, on first use, so an extract
        doesn't depend on the loads of sources that it doesn't use.
        """
        self.resolve(group)
        return self._resolved[group]

    def release(self) -> None:
        """Drop cached population data."""
        for name in ("population", "keys"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()
                del self.__dict__[name]
