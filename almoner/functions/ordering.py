"""Sort keys. Throughout the library null sorts as the highest value, unlike Spark's default."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    name: str
    descending: bool
    nulls_first: bool

    @property
    def column(self) -> Column:
        """The sort expression to pass to `orderBy`."""
        col = F.col(self.name)
        if self.descending:
            return col.desc_nulls_first() if self.nulls_first else col.desc_nulls_last()
        return col.asc_nulls_first() if self.nulls_first else col.asc_nulls_last()

    def precedes(self, left: Column, right: Column) -> Column:
        """Return whether `left` sorts before `right`, assuming the two differ."""
        comparison = left > right if self.descending else left < right
        return F.coalesce(comparison, (left if self.nulls_first else right).isNull())


def asc(name: str) -> SortKey:
    return SortKey(name, descending=False, nulls_first=False)


def desc(name: str, nulls_first: bool = True) -> SortKey:
    return SortKey(name, descending=True, nulls_first=nulls_first)


def sort_columns(keys: Iterable[SortKey]) -> list[Column]:
    return [key.column for key in keys]
