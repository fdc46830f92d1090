"""Value conversions and derived measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(df: DataFrame) -> DataFrame:
    """Every string value equal to ``''`` becomes null; nothing is trimmed."""
    return df.select(
        *[
            F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def decimal_to_double(df: DataFrame) -> DataFrame:
    """Opt-in: every decimal column becomes the nearest double."""
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("double").alias(f.name)
            if isinstance(f.dataType, T.DecimalType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def rounded_percent(num: Column | str, den: Column | str) -> Column:
    """``round(num / den, 2) * 100`` as an integer, half away from zero, exact.

    For non-negative counts this is ``(200 * num + den) div (2 * den)``, which
    stays in integer arithmetic.  A zero or null divisor gives null.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    a, b = n * 200 + d, d * 2
    exact_quotient = ((a - a % b) / b).cast("long")
    return F.when(d == 0, F.lit(None)).otherwise(exact_quotient).cast("int")


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (nulls count nowhere)."""
    return F.count(F.when(cond, F.lit(1)))


def run_message(task: Column | str, job: Column | str, ts: Column | str) -> Column:
    """The sentence a success log row carries."""
    return F.concat(
        F.lit("Task "),
        _col(task),
        F.lit(" in DAG "),
        _col(job),
        F.lit(" succeeded on "),
        F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"),
        F.lit("."),
    )
