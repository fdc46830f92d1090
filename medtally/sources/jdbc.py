"""Relational sources and targets over JDBC.

Reads are partitioned on a numeric or time column so every executor pulls
its own slice; writes are batched statements from every partition.  These are
thin, declared uses of Spark's JDBC data source; the database itself is
outside the library.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """All columns of ``table``; filters applied later are pushed into the query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def query_scan(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` run at the source, read as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def jdbc_append(
    df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: Mapping[str, str] | None = None
) -> None:
    """Append ``df`` to ``table`` with batched inserts from every partition."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_append_missing(
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    batch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append only rows whose ``keys`` the target does not hold yet.

    A database target has no partitions to replace, so a repeatable load
    reads the target's key columns (only those columns are fetched), removes
    rows already present with a left-anti join, and appends the rest.  Rows
    with a null key are appended, as they can never be matched.
    """
    spark = df.sparkSession
    existing = table_scan(spark, url, table, properties=properties).select(*keys).distinct()
    complete = None
    for k in keys:
        cond = df[k].isNotNull()
        complete = cond if complete is None else complete & cond
    fresh = df.where(complete).join(existing, keys, "left_anti").unionByName(df.where(~complete))
    jdbc_append(fresh, url, table, batch_size, properties)
