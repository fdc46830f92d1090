"""Unions, joins, distinct counts and conditional sums.

These are thin, named compositions of DataFrame calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def union_live_archive(live: DataFrame, archive: DataFrame) -> DataFrame:
    """``UNION ALL`` of the live and archive tables by column name.

    Columns only the archive has (its ``archived_ts``) are dropped; nothing is
    de-duplicated.
    """
    return live.unionByName(archive.select(*[F.col(f"`{c}`") for c in live.columns]))


def run_concurrently(fn, items, max_workers: int = 8) -> list:
    """Apply ``fn`` to independent ``items`` from several driver threads.

    Each call submits its own Spark jobs; running them side by side lets the
    cluster work on several small tables at once instead of one after another.
    Results keep the order of ``items``; the first error is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(item) for item in items]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``fact`` to a dimension, which Spark broadcasts only while it is small in bytes."""
    return fact.join(dim, on=on if isinstance(on, str) else list(on), how=how)








def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with at least one equal-keyed row in ``right``.

    Never multiplies rows; a null key never matches.
    """
    return left.join(right.select(*keys), on=list(keys), how="left_semi")


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(rows with every key set, rows with a null key)``.

    Rows with a null key can never match an equi-join, and in an outer or anti
    join they would all hash to one shuffle partition; splitting them off keeps
    them out of the shuffle entirely.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return df.where(complete), df.where(~complete)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` without an equal-keyed row in ``right``; null keys never match, so they are kept."""
    keyed, unkeyed = split_null_keys(left, keys)
    return keyed.join(right.select(*keys), on=list(keys), how="left_anti").unionByName(unkeyed)






def first_row(df: DataFrame, order_by: Sequence[Column | str], cols: Sequence[str]) -> DataFrame:
    """The first row by ``order_by``: at most one row, none for empty input."""
    return df.orderBy(*order_by).limit(1).select(*cols)
