"""Top-k reports whose rows are distinct tuples.

``SELECT DISTINCT ... ORDER BY c LIMIT k`` done naively shuffles every
qualifying tuple for the distinct, only to keep k of them. The k smallest
distinct tuples, however, all have an ordering value at or before the k-th
smallest *distinct value* of ``c``: there are already at least k distinct
tuples up to that value. So we first take the k best distinct values of the
ordering column (a tiny aggregate, since partial aggregation collapses them
on the map side), filter the rows to that boundary, and only then run the
distinct and the final ``TakeOrderedAndProject``. The answer is identical;
the shuffle shrinks from all qualifying rows to a few.

Ties across the cut are broken on the remaining output columns, ascending
with NULLs first, so the same rows come back under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tie_break(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-first ordering on the given columns."""
    return [F.asc_nulls_first(c) for c in columns]


def boundary_filter(
    values: DataFrame, order: str, k: int, ascending: bool
) -> Column:
    """Predicate keeping rows whose ``order`` value may reach the top k.

    ``values`` holds the candidate ordering values (one column named
    ``order``). Ascending order puts NULLs first, descending puts them last,
    as SQL does.
    """
    distinct_values = values.select(order).distinct()
    if ascending:
        top = distinct_values.orderBy(F.asc_nulls_first(order)).limit(k)
        bound = top.agg(F.max(order)).scalar()
        return F.col(order).isNull() | (F.col(order) <= bound)
    top = distinct_values.orderBy(F.desc_nulls_last(order)).limit(k)
    summary = top.agg(
        F.struct(F.min(order).alias("lo"), F.count(order).alias("n")).alias("s")
    ).scalar()
    enough = summary.getField("n") >= F.lit(k)
    return (F.col(order) >= summary.getField("lo")) | (F.col(order).isNull() & ~enough)


def top_k_distinct(
    df: DataFrame,
    order: str,
    k: int,
    ascending: bool,
    values: DataFrame | None = None,
) -> DataFrame:
    """The first ``k`` distinct rows of ``df`` ordered by ``order``.

    ``values`` may give a cheaper source of the ordering values than ``df``
    itself, for example one side of a join that ``df`` is built from; it must
    contain every value of ``order`` that occurs in ``df``.
    """
    others = [c for c in df.columns if c != order]
    source = values if values is not None else df
    keep = boundary_filter(source, order, k, ascending)
    primary = F.asc_nulls_first(order) if ascending else F.desc_nulls_last(order)
    return df.where(keep).distinct().orderBy(primary, *tie_break(others)).limit(k)


def top_k(df: DataFrame, order: Column, k: int) -> DataFrame:
    """The first ``k`` rows by ``order``, repeats kept, ties broken on the rest.

    Spark plans this as ``TakeOrderedAndProject``: each task keeps its own k
    best rows and only those are merged, so no full sort happens.
    """
    return df.orderBy(order, *tie_break(df.columns)).limit(k)
