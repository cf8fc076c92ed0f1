"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the referenced expressions, once per
    reference. It does not push down a filter on the output of a generator.
    """
    return F.explode(F.array(expr))
