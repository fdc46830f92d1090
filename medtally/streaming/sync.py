"""The copy job as a stream: every appended source row reaches both targets once.

Each qualifying catalog table is one streaming query with its own checkpoint.
A micro-batch is renamed by the catalog list, empty strings become null, and
the batch is written to every target as the partition of its batch id.  The
checkpoint records which batches committed; a batch replayed after a restart
rewrites its own partitions, so targets never hold a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.plans import sync
from medtally.sources.sinks import replace_partitions
from medtally.sources.tables import SourceTables


class FanoutBatch:
    """``foreachBatch`` body writing one batch to every target, keyed by batch id."""

    def __init__(self, paths: dict[str, str]):
        self.paths = paths

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).persist()
        errors = []
        try:
            for name, path in self.paths.items():
                try:
                    replace_partitions(keyed, path, ["batch_id"])
                except Exception as exc:
                    errors.append(f"{name}: {exc}")
        finally:
            keyed.unpersist()
        if errors:
            raise RuntimeError("; ".join(errors))


def run_catalog_sync_stream(
    spark: SparkSession,
    tables: SourceTables,
    out: str,
    names: tuple[str, ...] = ("visits", "stays", "profiles", "requisitions", "patients"),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliver every qualifying table's rows to both targets; returns rows held per target."""
    sources = {n: tables.read(n) for n in names if tables.exists(n)}
    plan = sync.catalog_plan(tables["sync_catalog"], {n: len(df.columns) for n, df in sources.items()})
    targets = sync.SyncTargets(spark, f"{out}/targets")
    queries, delivered = [], []
    for entry in plan:
        if entry.status is not None:
            continue
        stream = sync.append_by_catalog(tables.stream(entry.table_name, max_files_per_trigger), entry.columns)
        queries.append(
            stream.writeStream.foreachBatch(FanoutBatch(targets.paths(entry.table_name)))
            .option("checkpointLocation", f"{out}/checkpoints/{entry.table_name}")
            .trigger(availableNow=True)
            .start()
        )
        delivered.append(entry.table_name)
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    schemas = {n: sources[n].schema for n in delivered}
    return sync.delivered_counts(targets, delivered, schemas, name="rows_delivered")


# Check query: every row of each qualifying table reaches both targets once.
CATALOG_SYNC_STREAM_SQL = (
    "WITH "
    + sync._CATALOG_STATUS_SQL.replace(
        "UNION ALL SELECT 'visits_archive', (SELECT count(*) FROM (DESCRIBE visits_archive))\n  ", ""
    )
    + """
SELECT t.target, c.table_name, CAST(count(*) AS BIGINT) AS rows_delivered
FROM checked c JOIN recent r ON r.t = c.table_name, targets t
WHERE c.problem IS NULL
GROUP BY t.target, c.table_name
"""
)
