"""Variable binding and search helpers for Spark array expressions."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.barrier import prevent_pushdown


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_indices(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the items that satisfy ``predicate``."""
    return F.filter(
        F.transform(items, lambda item, i: F.when(predicate(item), i)),
        lambda i: i.isNotNull(),
    )


class ProjectionChain:
    """Splits a long row-wise computation into chained projections, since Spark limits expression resolution depth."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        existing_names = {name.lower() for name in rows.columns}
        self._free_names = (
            name
            for index in count()
            if (name := f"_step_{index}") not in existing_names
        )
        self._helpers: list[str] = []

    def compute(self, value: Column) -> Column:
        """Add ``value`` as a temporary column with a non-conflicting name, and return that column."""
        self._helpers.append(next(self._free_names))
        self.rows = self.rows.withColumn(self._helpers[-1], prevent_pushdown(value))
        return F.col(self._helpers[-1])

    def finish(self, /, **results: Column) -> DataFrame:
        """Return the DataFrame with ``results`` added and the temporary columns dropped."""
        return self.rows.withColumns(results).drop(*self._helpers)
