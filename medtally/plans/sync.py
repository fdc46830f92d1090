"""Catalog-driven copy of recently entered rows to several targets.

The catalog lists tables and, per scope, the ordered target column list.  Only
the catalog (a few rows of metadata) is brought to the driver, to decide which
tables to read; every table's rows are read, staged and written by executors.

A table is copied when its name is a plain identifier, it has a column list
for the copy scope, it exists among the given tables and the list length
equals its column count.  Each window is extracted once into a run-private
staging folder and then written to every target as the partition of that
window, so a retry of the same window replaces rather than duplicates rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally import config
from medtally.functions.dates import as_datetime, as_interval, in_range, trailing_window, ts_lit, where_between
from medtally.functions.values import count_when, empty_to_null
from medtally.operators.relational import run_concurrently
from medtally.plans.runlog import RunLog
from medtally.schemas import SYNC_OUTCOME_SCHEMA
from medtally.sources.sinks import fanout_write, read_or_empty, rewrite_partitions
from medtally.sources.staging import parquet_stage_write

# Names the copy job accepts: lower-case letters, digits and underscores, not starting with a digit.
TABLE_NAME = r"[a-z_][a-z0-9_]*"

STATUS_BAD_NAME = "bad_name"
STATUS_NO_COLUMNS = "no_columns"
STATUS_MISSING_TABLE = "missing_table"
STATUS_BAD_COLUMNS = "bad_columns"
STATUS_EMPTY = "empty"
STATUS_COPIED = "copied"
STATUS_FAILED = "failed"


def catalog_tables(catalog: DataFrame) -> DataFrame:
    """Distinct table names, exactly as stored, whatever their scope."""
    return catalog.select("table_name").distinct()


def catalog_columns(catalog: DataFrame, scope: int = config.SYNC_SCOPE) -> DataFrame:
    """One row per element of each table's column list for ``scope``."""
    return catalog.where((F.col("scope_code") == scope) & F.col("column_names").isNotNull()).select(
        "table_name",
        F.posexplode("column_names").alias("pos", "column_name"),
    ).select("table_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name")


def _column_count_map(source_columns: Mapping[str, int]):
    pairs = []
    for name, count in sorted(source_columns.items()):
        pairs += [F.lit(name), F.lit(int(count))]
    return F.create_map(*pairs)


def catalog_validation(
    catalog: DataFrame, source_columns: Mapping[str, int], scope: int = config.SYNC_SCOPE
) -> DataFrame:
    """Per catalog name: listings, name check, column list, existence and arity."""
    in_scope = (F.col("scope_code") == scope) & F.col("column_names").isNotNull()
    per_name = catalog.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("listings"),
        F.max(in_scope).alias("has_columns"),
        F.size(F.max(F.when(in_scope, F.col("column_names")))).alias("list_length"),
    )
    columns = F.try_element_at(_column_count_map(source_columns), F.col("table_name"))
    exists = columns.isNotNull()
    return per_name.select(
        "table_name",
        "listings",
        F.col("table_name").rlike(rf"\A{TABLE_NAME}\z").alias("valid_name"),
        F.coalesce(F.col("has_columns"), F.lit(False)).alias("has_columns"),
        exists.alias("table_exists"),
        F.when(F.col("has_columns") & exists, F.col("list_length") == columns).alias("arity_ok"),
    )


@dataclass
class CatalogEntry:
    table_name: str
    status: str | None
    columns: list[str] | None


def catalog_plan(
    catalog: DataFrame, source_columns: Mapping[str, int], scope: int = config.SYNC_SCOPE
) -> list[CatalogEntry]:
    """Decide, per distinct catalog name, whether it can be copied.

    The status is the first that applies of bad name, no column list, missing
    table and arity mismatch; ``None`` means the table can be copied.  Should a
    name have several lists for the scope, the greatest is used, so the choice
    never depends on row order.  This is the only place where catalog rows
    reach the driver.
    """
    in_scope = (F.col("scope_code") == scope) & F.col("column_names").isNotNull()
    rows = (
        catalog.groupBy("table_name")
        .agg(F.max(F.when(in_scope, F.col("column_names"))).alias("columns"))
        .collect()
    )
    plan = []
    for row in sorted(rows, key=lambda r: r.table_name):
        name, columns = row.table_name, row.columns
        if not re.fullmatch(TABLE_NAME, name):
            status = STATUS_BAD_NAME
        elif columns is None:
            status = STATUS_NO_COLUMNS
        elif name not in source_columns:
            status = STATUS_MISSING_TABLE
        elif len(columns) != source_columns[name]:
            status = STATUS_BAD_COLUMNS
        else:
            status = None
        plan.append(CatalogEntry(name, status, list(columns) if columns is not None else None))
    return plan


def recent_rows(df: DataFrame, as_of, lookback=config.DEFAULT_LOOKBACK, ts: str = "entry_ts") -> DataFrame:
    """Rows with ``as_of - lookback <= ts <= as_of``; null times never match."""
    lo, hi = trailing_window(as_of, lookback)
    return where_between(df, ts, lo, hi, closed_right=True)


def positional_rename(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bind values to ``columns`` by position, after an arity check."""
    if len(columns) != len(df.columns):
        raise ValueError(f"column list has {len(columns)} names for {len(df.columns)} columns")
    return df.toDF(*columns)


def append_by_catalog(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows shaped as the copy loader inserts them: renamed by position, ``''`` as null."""
    return empty_to_null(positional_rename(df, columns))


def recent_row_counts(
    catalog: DataFrame, sources: Mapping[str, DataFrame], as_of, lookback=config.DEFAULT_LOOKBACK
) -> DataFrame:
    """Rows in the trailing window for every catalog name that is a given table."""
    lo, hi = trailing_window(as_of, lookback)
    names = sorted({r.table_name for r in catalog_tables(catalog).collect()} & set(sources))
    # The window is a filter, not a conditional count, so it reaches the scan;
    # a global count over no rows still yields one row with 0.
    parts = [
        where_between(sources[name], "entry_ts", lo, hi, closed_right=True)
        .agg(F.count(F.lit(1)).alias("recent_rows"))
        .select(F.lit(name).alias("table_name"), "recent_rows")
        for name in names
    ]
    if not parts:
        return catalog.sparkSession.createDataFrame([], "table_name string, recent_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sync_coverage_gaps(catalog: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Rows a daily midnight copy with a 10-minute look-back reaches, and misses."""
    names = sorted({r.table_name for r in catalog_tables(catalog).collect()} & set(sources))
    parts = []
    for name in names:
        ts = F.col("entry_ts")
        midnight = F.to_date(ts).cast("timestamp_ntz")
        covered = ((F.hour(ts) == 23) & (F.minute(ts) >= 50)) | (ts == midnight)
        parts.append(
            sources[name]
            .agg(F.count(ts).alias("rows_total"), count_when(covered).alias("rows_covered"))
            .select(
                F.lit(name).alias("table_name"),
                "rows_total",
                "rows_covered",
                (F.col("rows_total") - F.col("rows_covered")).alias("rows_missed"),
            )
        )
    if not parts:
        return catalog.sparkSession.createDataFrame(
            [], "table_name string, rows_total bigint, rows_covered bigint, rows_missed bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def window_key(value) -> str:
    return as_datetime(value).strftime("%Y%m%dT%H%M%S%f")


class SyncTargets:
    """Copy targets as folders: ``<root>/<target>/<table>``, partitioned by window."""

    def __init__(self, spark: SparkSession, root: str, names: Sequence[str] = config.SYNC_TARGETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = tuple(names)

    def path(self, target: str, table: str) -> str:
        return f"{self.root}/{target}/{table}"

    def paths(self, table: str) -> dict[str, str]:
        return {t: self.path(t, table) for t in self.names}

    def read(self, target: str, table: str, schema=None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(self.path(target, table))
        return read_or_empty(self.spark, self.path(target, table), schema)

    def row_counts(self, tables: Sequence[str], schemas: Mapping) -> DataFrame:
        """Rows held per (target, table), counted by executors over the target files."""
        parts = []
        for target in self.names:
            for table in tables:
                df = self.read(target, table, schemas[table])
                parts.append(
                    df.agg(F.count(F.lit(1)).alias("rows")).select(
                        F.lit(target).alias("target"), F.lit(table).alias("table_name"), "rows"
                    )
                )
        if not parts:
            return self.spark.createDataFrame([], "target string, table_name string, rows bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def catalog_sync(
    spark: SparkSession,
    catalog: DataFrame,
    sources: Mapping[str, DataFrame],
    targets: SyncTargets,
    staging_root: str,
    as_of,
    lookback=config.DEFAULT_LOOKBACK,
    log: RunLog | None = None,
    job: str = "catalog_sync",
) -> DataFrame:
    """Copy every qualifying table's trailing window to every target.

    Returns one outcome row per (target, catalog name).  A table without rows
    in the window is reported ``empty`` and nothing is written for it.
    """
    as_of = as_datetime(as_of)
    key = window_key(as_of)
    source_columns = {name: len(df.columns) for name, df in sources.items()}
    target_errors: dict[str, list[str]] = {t: [] for t in targets.names}

    def copy(entry: CatalogEntry) -> list[tuple]:
        if entry.status is not None:
            return [(t, entry.table_name, entry.status, 0, None) for t in targets.names]
        window = append_by_catalog(recent_rows(sources[entry.table_name], as_of, lookback), entry.columns)
        written = fanout_write(
            window,
            targets.paths(entry.table_name),
            f"{staging_root}/{entry.table_name}",
            partition={"sync_window": key},
            skip_empty=True,
        )
        return [
            (w.target, entry.table_name, STATUS_FAILED, 0, w.error)
            if not w.ok
            else (w.target, entry.table_name, STATUS_COPIED if w.rows else STATUS_EMPTY, w.rows, None)
            for w in written
        ]

    outcomes = []
    for result in run_concurrently(copy, catalog_plan(catalog, source_columns)):
        for target, table, status, rows, error in result:
            outcomes.append((target, table, status, rows))
            if error is not None:
                target_errors[target].append(f"{table}: {error}")
    if log is not None:
        _log_targets(log, job, as_of, target_errors)
    return spark.createDataFrame(outcomes, SYNC_OUTCOME_SCHEMA)


def _log_targets(log: RunLog, job: str, run_ts, errors: dict[str, list[str]]) -> None:
    """One success or failure log row per target, written together."""
    log.record(
        successes=[(job, f"copy_to_{t}", run_ts, None, None) for t, errs in errors.items() if not errs],
        failures=[(job, f"copy_to_{t}", run_ts, "\n".join(errs), 0, None, None) for t, errs in errors.items() if errs],
    )


def backfill_windows(df: DataFrame, start, end, lookback, ts: str = "entry_ts") -> DataFrame:
    """Rows with ``start <= ts <= end``, each tagged with exactly one window.

    Windows are ``[k*L, (k+1)*L)`` since 1970, whatever the range, so a row always
    belongs to the same window and one on a boundary belongs to the later window.
    """
    step = int(as_interval(lookback).total_seconds() * 1_000_000)
    epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
    number = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col(ts)) / F.lit(step))
    window = F.date_format(F.timestamp_add("MICROSECOND", number * F.lit(step), epoch), "yyyyMMdd'T'HHmmssSSSSSS")
    return where_between(df, ts, as_datetime(start), as_datetime(end), closed_right=True).withColumn("sync_window", window)


def catalog_sync_backfill(
    spark: SparkSession,
    catalog: DataFrame,
    sources: Mapping[str, DataFrame],
    targets: SyncTargets,
    staging_root: str,
    start,
    end,
    lookback=config.DEFAULT_LOOKBACK,
) -> list[str]:
    """Copy ``[start, end]`` in consecutive windows, each window a partition per target.

    Afterwards each target holds exactly the source rows of the range, whatever windows
    earlier runs used: rows of the range are taken out of every partition that has any,
    and rows outside it stay.  Returns the names of the copied tables.
    """
    source_columns = {name: len(df.columns) for name, df in sources.items()}
    entries = [e for e in catalog_plan(catalog, source_columns) if e.status is None]

    def copy(entry: CatalogEntry) -> str:
        source = sources[entry.table_name]
        shaped = append_by_catalog(backfill_windows(source, start, end, lookback), [*entry.columns, "sync_window"])
        root = f"{staging_root}/{entry.table_name}-{uuid.uuid4().hex[:12]}"
        staged = parquet_stage_write(shaped, f"{root}/new")
        entered = F.col(f"`{entry.columns[source.columns.index('entry_ts')]}`")
        inside = F.coalesce(in_range(entered, start, end, closed_right=True), F.lit(False))
        for target, path in targets.paths(entry.table_name).items():
            held = read_or_empty(spark, path, staged.schema)
            windows = staged.select("sync_window").union(held.where(inside).select("sync_window")).distinct()
            windows = parquet_stage_write(windows, f"{root}/{target}-windows")
            kept = held.where(~inside).join(windows, "sync_window", "left_semi").select(*staged.columns)
            rows = staged.unionByName(parquet_stage_write(kept, f"{root}/{target}"))
            rewrite_partitions(rows, path, "sync_window", windows)
        return entry.table_name

    return run_concurrently(copy, entries)


class HighWaterMarks:
    """Per-table high-water marks, stored as one file per committed run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def get(self, table: str) -> datetime | None:
        """The latest committed mark of ``table``, or None before its first copy."""
        if not self._exists(table):
            return None
        marks = read_or_empty(self.spark, f"{self.root}/{table}", "hwm timestamp_ntz")
        row = marks.agg(F.max("hwm").alias("hwm")).collect()[0]
        return row.hwm

    def commit(self, table: str, value) -> None:
        self.spark.createDataFrame([(as_datetime(value),)], "hwm timestamp_ntz").coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.root}/{table}")


def catalog_sync_incremental(
    spark: SparkSession,
    catalog: DataFrame,
    sources: Mapping[str, DataFrame],
    targets: SyncTargets,
    marks: HighWaterMarks,
    staging_root: str,
    run_ts,
    log: RunLog | None = None,
    job: str = "catalog_sync_incremental",
    plan: list[CatalogEntry] | None = None,
) -> list[tuple]:
    """One incremental run: copy rows entered after each table's mark up to ``run_ts``.

    The mark advances only after every target committed.  The target partition
    is keyed by the mark the run started from, so a failed or repeated run
    rewrites the same partition and nothing is lost or doubled.  A caller
    running several times in a row may pass the catalog ``plan`` once.
    """
    run_ts = as_datetime(run_ts)
    source_columns = {name: len(df.columns) for name, df in sources.items()}
    errors: dict[str, list[str]] = {t: [] for t in targets.names}

    def copy(entry: CatalogEntry) -> list:
        mark = marks.get(entry.table_name)
        if mark is not None and mark >= run_ts:
            return []
        rows = sources[entry.table_name].where(F.col("entry_ts") <= ts_lit(run_ts))
        if mark is not None:
            rows = rows.where(F.col("entry_ts") > ts_lit(mark))
        shaped = append_by_catalog(rows, entry.columns)
        key = window_key(mark) if mark is not None else "start"
        written = fanout_write(
            shaped,
            targets.paths(entry.table_name),
            f"{staging_root}/{entry.table_name}-{window_key(run_ts)}",
            partition={"from_mark": key},
        )
        if all(w.ok for w in written):
            marks.commit(entry.table_name, run_ts)
        return [(w, entry.table_name) for w in written]

    outcomes = []
    entries = [e for e in (plan or catalog_plan(catalog, source_columns)) if e.status is None]
    for written in run_concurrently(copy, entries):
        for w, table in written:
            outcomes.append((w.target, table, w.ok, w.rows))
            if not w.ok:
                errors[w.target].append(f"{table}: {w.error}")
    if log is not None:
        _log_targets(log, job, run_ts, errors)
    return outcomes


def delivered_counts(targets: SyncTargets, tables: Sequence[str], schemas: Mapping, name: str = "rows_copied") -> DataFrame:
    return targets.row_counts(tables, schemas).withColumnRenamed("rows", name)


# Check query: distinct catalog names.
CATALOG_TABLES_SQL = "SELECT DISTINCT table_name FROM sync_catalog"

# Check query: ordered column lists of the copy scope.
CATALOG_COLUMNS_SQL = """
SELECT table_name, CAST(pos AS INTEGER) AS position, column_names[pos] AS column_name
FROM (SELECT table_name, column_names, unnest(range(1, len(column_names) + 1)) AS pos
      FROM sync_catalog WHERE scope_code = {scope} AND column_names IS NOT NULL)
"""

_GIVEN_TABLES_SQL = """
given(name, ncols) AS (
  SELECT 'visits', (SELECT count(*) FROM (DESCRIBE visits))
  UNION ALL SELECT 'visits_archive', (SELECT count(*) FROM (DESCRIBE visits_archive))
  UNION ALL SELECT 'stays', (SELECT count(*) FROM (DESCRIBE stays))
  UNION ALL SELECT 'profiles', (SELECT count(*) FROM (DESCRIBE profiles))
  UNION ALL SELECT 'requisitions', (SELECT count(*) FROM (DESCRIBE requisitions))
  UNION ALL SELECT 'patients', (SELECT count(*) FROM (DESCRIBE patients))
)
"""

# Check query: per-name validation of the catalog.
CATALOG_VALIDATION_SQL = (
    "WITH "
    + _GIVEN_TABLES_SQL
    + """, per_name AS (
  SELECT table_name, CAST(count(*) AS INTEGER) AS listings,
         bool_or(scope_code = 100 AND column_names IS NOT NULL) AS has_columns,
         max(len(column_names)) FILTER (WHERE scope_code = 100 AND column_names IS NOT NULL) AS list_length
  FROM sync_catalog GROUP BY table_name
)
SELECT p.table_name, p.listings,
       regexp_full_match(p.table_name, '[a-z_][a-z0-9_]*') AS valid_name,
       p.has_columns, g.name IS NOT NULL AS table_exists,
       CASE WHEN p.has_columns AND g.name IS NOT NULL THEN p.list_length = g.ncols END AS arity_ok
FROM per_name p LEFT JOIN given g ON p.table_name = g.name
"""
)

_RECENT_UNION_SQL = """
recent AS (
  SELECT 'visits' AS t, entry_ts FROM visits UNION ALL SELECT 'visits_archive', entry_ts FROM visits_archive
  UNION ALL SELECT 'stays', entry_ts FROM stays UNION ALL SELECT 'profiles', entry_ts FROM profiles
  UNION ALL SELECT 'requisitions', entry_ts FROM requisitions UNION ALL SELECT 'patients', entry_ts FROM patients
)
"""

# Check query: rows in the trailing window per listed, given table.
RECENT_ROW_COUNTS_SQL = (
    "WITH "
    + _RECENT_UNION_SQL
    + """
SELECT c.table_name,
       CAST(count(r.entry_ts) FILTER (WHERE r.entry_ts BETWEEN {as_of} - {lookback} AND {as_of}) AS BIGINT) AS recent_rows
FROM (SELECT DISTINCT table_name FROM sync_catalog) c JOIN recent r ON r.t = c.table_name
GROUP BY c.table_name
"""
)

# Check query: the coverage of a daily midnight copy with a 10-minute look-back.
SYNC_COVERAGE_GAPS_SQL = (
    "WITH "
    + _RECENT_UNION_SQL
    + """, flagged AS (
  SELECT c.table_name, r.entry_ts,
         (hour(r.entry_ts) = 23 AND minute(r.entry_ts) >= 50) OR r.entry_ts = CAST(CAST(r.entry_ts AS DATE) AS TIMESTAMP) AS covered
  FROM (SELECT DISTINCT table_name FROM sync_catalog) c JOIN recent r ON r.t = c.table_name
)
SELECT table_name, CAST(count(entry_ts) AS BIGINT) AS rows_total,
       CAST(count(entry_ts) FILTER (WHERE covered) AS BIGINT) AS rows_covered,
       CAST(count(entry_ts) - count(entry_ts) FILTER (WHERE covered) AS BIGINT) AS rows_missed
FROM flagged GROUP BY table_name
"""
)

# Check query: the trailing window of the patients table.
RECENT_PATIENTS_SQL = "SELECT * FROM patients WHERE entry_ts BETWEEN {as_of} - {lookback} AND {as_of}"

# Check query: the trailing window of patients as the copy loader inserts it.
APPEND_PATIENTS_BY_CATALOG_SQL = """
SELECT patient_id, facility_code, nullif(patient_name, '') AS patient_name, nullif(gender, '') AS gender,
       birth_date, nullif(address_line, '') AS address_line, balance_amount, entry_ts, is_valid
FROM patients WHERE entry_ts BETWEEN {as_of} - {lookback} AND {as_of}
"""

# Check query: every patients row with empty strings as null.
EMPTY_TO_NULL_PATIENTS_SQL = """
SELECT patient_id, facility_code, nullif(patient_name, '') AS patient_name, nullif(gender, '') AS gender,
       birth_date, nullif(address_line, '') AS address_line, balance_amount, entry_ts, is_valid
FROM patients
"""

# Check query: balances as doubles.
DECIMAL_TO_DOUBLE_PATIENTS_SQL = "SELECT patient_id, CAST(balance_amount AS DOUBLE) AS balance_amount FROM patients"

# Check query: the staged and re-read patients table equals the table.
STAGING_ROUNDTRIP_PATIENTS_SQL = "SELECT * FROM patients"

# Check query: both targets hold the patients window once.
FANOUT_PATIENTS_SQL = """
SELECT t.target, p.* FROM patients p, (VALUES ('target_a'), ('target_b')) t(target)
WHERE p.entry_ts BETWEEN {as_of} - {lookback} AND {as_of}
"""

_CATALOG_STATUS_SQL = (
    _GIVEN_TABLES_SQL
    + ", "
    + _RECENT_UNION_SQL
    + """, per_name AS (
  SELECT table_name,
         bool_or(scope_code = 100 AND column_names IS NOT NULL) AS has_columns,
         max(len(column_names)) FILTER (WHERE scope_code = 100 AND column_names IS NOT NULL) AS list_length
  FROM sync_catalog GROUP BY table_name
), checked AS (
  SELECT p.table_name,
         CASE WHEN NOT regexp_full_match(p.table_name, '[a-z_][a-z0-9_]*') THEN 'bad_name'
              WHEN NOT p.has_columns THEN 'no_columns'
              WHEN g.name IS NULL THEN 'missing_table'
              WHEN p.list_length <> g.ncols THEN 'bad_columns' END AS problem
  FROM per_name p LEFT JOIN given g ON p.table_name = g.name
), targets(target) AS (VALUES ('target_a'), ('target_b'))
"""
)

# Check query: the copy job's outcome per target and catalog name.
CATALOG_SYNC_SQL = (
    "WITH "
    + _CATALOG_STATUS_SQL
    + """, counts AS (
  SELECT t AS table_name, count(*) FILTER (WHERE entry_ts BETWEEN {as_of} - {lookback} AND {as_of}) AS n
  FROM recent GROUP BY t
), status AS (
  SELECT c.table_name,
         coalesce(c.problem, CASE WHEN coalesce(n.n, 0) = 0 THEN 'empty' ELSE 'copied' END) AS status,
         coalesce(n.n, 0) AS n
  FROM checked c LEFT JOIN counts n ON c.table_name = n.table_name
)
SELECT t.target, s.table_name, s.status,
       CAST(CASE WHEN s.status = 'copied' THEN s.n ELSE 0 END AS BIGINT) AS rows_copied
FROM status s, targets t
"""
)

# Check query: rows each target holds after copying a time range of every
# qualifying table (a null start means from the beginning).
CATALOG_SYNC_RANGE_SQL = (
    "WITH "
    + _CATALOG_STATUS_SQL
    + """
SELECT t.target, c.table_name,
       CAST(count(r.entry_ts) FILTER (WHERE ({start} IS NULL OR r.entry_ts >= {start}) AND r.entry_ts <= {end}) AS BIGINT) AS rows_copied
FROM checked c JOIN recent r ON r.t = c.table_name, targets t
WHERE c.problem IS NULL
GROUP BY t.target, c.table_name
"""
)
