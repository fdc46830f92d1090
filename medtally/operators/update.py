"""Column updates of one day's rows, computed as a new version of that day.

Spark has no ``UPDATE`` for Parquet tables, so an update is a pure function
from the day's old rows and the update rows to the day's new rows; the caller
stages the result and replaces the day's partition.  A match flag, not
``coalesce``, decides which rows change, so an update may set a value to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtally.functions.dates import date_lit


def update_keyed(
    target_day: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``target_day`` with ``columns`` taken from the update row of equal ``keys``.

    Several update rows for one key resolve to the greatest by ``order_by``
    (by default by the updated values themselves), so the result never depends
    on row order.  Target rows without a match keep their values; update rows
    without a target row are ignored; no row is inserted.
    """
    order = F.struct(*(order_by or columns))
    picked = updates.groupBy(*keys).agg(F.max_by(F.struct(*columns), order).alias("_new")).withColumn(
        "_matched", F.lit(True)
    )
    joined = target_day.join(picked, list(keys), "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in target_day.columns
        ]
    )


def update_unkeyed(
    target_day: DataFrame, updates: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Every row of ``target_day`` takes ``columns`` from the last update row by ``order_by``.

    The winner is one aggregated row, fetched to the driver as literals (a
    proven single row), so the target is rewritten by a projection with no
    join.  With no update rows the target is returned unchanged.
    """
    winner = updates.agg(
        F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_new"), F.count(F.lit(1)).alias("_n")
    ).collect()[0]
    if winner["_n"] == 0:
        return target_day
    values = winner["_new"].asDict()
    types = dict(target_day.dtypes)
    return target_day.select(
        *[
            F.lit(values[c]).cast(types[c]).alias(c) if c in columns else F.col(c)
            for c in target_day.columns
        ]
    )


def update_current_day(
    target: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    as_of,
    keys: Sequence[str] = (),
    order_by: Sequence[str] | None = None,
    day_column: str = "snapshot_date",
) -> DataFrame:
    """The whole target after updating the rows dated ``as_of``'s day.

    With ``keys``, rows take the update row with equal keys; without, every row
    of the day takes the last update row by ``order_by``.  Rows of other days
    pass through unchanged and nothing is inserted.
    """
    today = F.col(day_column) == date_lit(as_of)
    day_rows, other_rows = target.where(today), target.where(~today | F.col(day_column).isNull())
    if keys:
        new_day = update_keyed(day_rows, updates, columns, keys, order_by)
    else:
        new_day = update_unkeyed(day_rows, updates, columns, order_by or list(columns))
    return other_rows.unionByName(new_day)
