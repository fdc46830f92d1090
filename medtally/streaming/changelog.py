"""A keyed result table fed by ``foreachBatch``.

Each micro-batch's output is written as the partition of its batch id,
replacing any earlier attempt of the same batch, so a batch replayed after a
restart adds nothing.  Readers see either the latest row per key (for
running totals kept in Spark's state store) or the sum of per-batch deltas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtally.sources.sinks import read_or_empty, replace_partitions


class BatchChangelog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), self.path, ["batch_id"])

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        return read_or_empty(spark, self.path, full)

    def latest(self, spark: SparkSession, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """The row of each key from its latest batch."""
        values = [f.name for f in schema.fields if f.name not in keys]
        rows = self.read(spark, schema)
        picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def summed(self, spark: SparkSession, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """Per key, the sum of every batch's deltas."""
        values = [f.name for f in schema.fields if f.name not in keys]
        return self.read(spark, schema).groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in values])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write the current result (one row per key) as a table of its own and read it back.

    The result is computed from the changelog folder and written to another
    folder, so no plan overwrites files it is reading.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
