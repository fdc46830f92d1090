"""Writing targets: appends, partition replacement and fan-out.

Every write that a retry could repeat is keyed: it replaces the partition of
its run (or window, or batch) instead of appending, so repeating it leaves the
same rows.  A fan-out stages its input once and then writes each target on its
own, so one failing target does not stop the other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from medtally.operators.relational import run_concurrently
from medtally.sources.staging import parquet_stage_counted


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with ``schema``; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def rewrite_partitions(rows: DataFrame, path: str, column: str, values: DataFrame) -> None:
    """Make ``rows`` the whole content of their partitions and of those in ``values``.

    ``values`` has the partition column; partitions without rows end up empty.  Both
    tables must be stored ones, not plans that read ``path``.
    """
    emptied = values.join(rows, column, "left_anti").collect()
    replace_partitions(rows.hint("rebalance", column), path, [column])
    nothing = rows.limit(0).drop(column)
    run_concurrently(lambda row: nothing.write.mode("overwrite").parquet(f"{path}/{column}={row[column]}"), emptied)


@dataclass
class WriteOutcome:
    target: str
    ok: bool
    rows: int
    error: str | None = None


def fanout_write(
    df: DataFrame,
    targets: Mapping[str, str],
    staging_path: str,
    partition: Mapping[str, str] | None = None,
    skip_empty: bool = False,
) -> list[WriteOutcome]:
    """Stage ``df`` once, then write the staged rows to every target.

    With ``partition`` (column to value), each target's partition for that
    value is replaced, so repeating the run changes nothing.  Without it the
    rows are appended.  With ``skip_empty``, an empty extract writes nothing.
    Errors are caught per target and reported; an extract that cannot be staged
    is reported for every target.
    """
    try:
        staged, rows = parquet_stage_counted(df, staging_path)
    except Exception as exc:
        return [WriteOutcome(name, False, 0, f"{type(exc).__name__}: {exc}") for name in targets]
    if skip_empty and rows == 0:
        return [WriteOutcome(name, True, 0) for name in targets]

    def write(item: tuple[str, str]) -> WriteOutcome:
        name, path = item
        try:
            if partition:
                out = staged.select(*staged.columns, *[F.lit(v).alias(k) for k, v in partition.items()])
                replace_partitions(out, path, list(partition))
            else:
                staged.write.mode("append").parquet(path)
            return WriteOutcome(name, True, rows)
        except Exception as exc:
            return WriteOutcome(name, False, 0, f"{type(exc).__name__}: {exc}")

    return run_concurrently(write, list(targets.items()))
