"""The facility statistics table and the daily jobs that fill it.

The table holds one wide row per facility and snapshot day, partitioned by
``snapshot_date``.  The outpatient job creates a day's rows, the inpatient and
lab jobs fill their columns in, and :func:`facility_snapshot` builds all of a
day's columns in one plan.  Every job writes by replacing whole day
partitions from a staged copy, so a rerun on the same day replaces its own
rows and never duplicates them, and no job overwrites files it is reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.functions.dates import (
    as_date,
    as_datetime,
    date_lit,
    days_between,
    report_month,
    shift_months,
    where_between,
)
from medtally.operators.update import update_keyed, update_unkeyed
from medtally.plans import inpatient, lab, outpatient
from medtally.plans.runlog import RunLog
from medtally.schemas import STATS_COLUMNS, STATS_SCHEMA
from medtally.sources.sinks import read_or_empty, replace_partitions
from medtally.sources.staging import csv_stage_read, csv_stage_write, parquet_stage_write

INPATIENT_COLUMNS = ("admissions", "discharges", "summaries")
LAB_COLUMNS = ("requests", "samples", "results")
#: The jobs that fill the statistics table.
REPORT_JOBS = ("outpatient_monthly", "inpatient_monthly", "lab_monthly")


def as_stats_rows(df: DataFrame, snapshot_day=None) -> DataFrame:
    """Shape report rows as statistics rows; absent measures become typed nulls."""
    cols = []
    for field in STATS_SCHEMA.fields:
        if field.name == "snapshot_date" and snapshot_day is not None:
            cols.append(date_lit(snapshot_day).alias("snapshot_date"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class StatsTable:
    """The statistics table at ``path``, with a private staging area for rewrites."""

    def __init__(self, spark: SparkSession, path: str, staging_root: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging_root = staging_root.rstrip("/")

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, STATS_SCHEMA).select(*STATS_COLUMNS)

    def read_day(self, day) -> DataFrame:
        return self.read().where(F.col("snapshot_date") == date_lit(day))

    def has_day(self, day) -> bool:
        """Whether the day's partition exists (a metadata lookup, no job)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshot_date={as_date(day).isoformat()}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def replace_days(self, rows: DataFrame, reads_table: bool = True) -> None:
        """Make ``rows`` the whole content of the days they cover.

        When ``rows`` were computed from this table they are first written to
        staging, so the plan has finished reading before any day is replaced;
        rows computed from the sources alone are written directly.
        """
        rows = as_stats_rows(rows)
        if reads_table:
            rows = parquet_stage_write(rows, f"{self.staging_root}/stats-{uuid.uuid4().hex[:12]}")
        replace_partitions(rows, self.path, ["snapshot_date"])

    def replace_range(self, rows: DataFrame, start_day, end_day, facility: int | None = None) -> None:
        """Make ``rows`` the whole content of every day from start to end.

        Days without new rows end up empty.  With ``facility``, the other
        facilities' rows of those days stay.
        """
        held = [day for day in days_between(start_day, end_day) if self.has_day(day)]
        if not held:
            return self.replace_days(rows, reads_table=False)
        rows = as_stats_rows(rows)
        if facility is not None:
            others = self.read().where(F.col("snapshot_date").between(date_lit(held[0]), date_lit(held[-1])))
            rows = rows.unionByName(others.where(~F.col("facility_code").eqNullSafe(F.lit(facility))))
        self.replace_held(rows, held)

    def replace_rows(self, rows: DataFrame, pairs: DataFrame) -> None:
        """Make ``rows`` the only ones of ``pairs`` (facility_code, snapshot_date); all others stay."""
        days = [row.snapshot_date for row in pairs.select("snapshot_date").distinct().collect()]
        others = self.read().where(F.col("snapshot_date").isin(days)).join(pairs, ["facility_code", "snapshot_date"], "left_anti")
        self.replace_held(as_stats_rows(rows).unionByName(others.select(*STATS_COLUMNS)), [day for day in days if self.has_day(day)])

    def replace_held(self, rows: DataFrame, held: Sequence) -> None:
        """Replace the days of ``rows``, and empty those of the ``held`` days that have none."""
        rows = parquet_stage_write(rows, f"{self.staging_root}/stats-{uuid.uuid4().hex[:12]}")
        filled = {row.snapshot_date for row in rows.select("snapshot_date").distinct().collect()}
        replace_partitions(rows, self.path, ["snapshot_date"])
        for day in {as_date(day) for day in held} - filled:
            nothing = rows.limit(0).drop("snapshot_date")
            nothing.write.mode("overwrite").parquet(f"{self.path}/snapshot_date={day.isoformat()}")


def facility_snapshot(
    tables: Mapping[str, DataFrame], as_of, facility: int | None = None
) -> DataFrame:
    """One wide row per outpatient report row, with inpatient and lab columns joined in."""
    op = outpatient.outpatient_monthly(tables["visits"], tables["visits_archive"], tables["facilities"], as_of, facility)
    inp = inpatient.inpatient_monthly(
        tables["stays"], tables["profiles"], tables["facilities"], as_of, facility
    ).select("facility_code", "year", "month", *INPATIENT_COLUMNS)
    lb = lab.lab_monthly(tables["requisitions"], tables["facilities"], as_of, facility).select(
        "facility_code", *LAB_COLUMNS
    )
    joined = op.join(inp, ["facility_code", "year", "month"], "left").join(lb, ["facility_code"], "left")
    return as_stats_rows(joined, as_datetime(as_of).date())


def _month_statistics(tables: Mapping[str, DataFrame], first_day, last_day, facility: int | None = None) -> DataFrame:
    """All measures per facility for each month that snapshots from first to last day report."""
    lo, hi = report_month(first_day)[0], shift_months(report_month(last_day)[0], 1)
    visits = where_between(tables["visits"], "entry_ts", lo, hi)
    archive = where_between(tables["visits_archive"], "entry_ts", lo, hi)
    stays = where_between(tables["stays"], "entry_ts", lo, hi)
    reqs = where_between(tables["requisitions"], "requested_ts", lo, hi)
    op = outpatient.outpatient_monthly_history(visits, archive, tables["facilities"], facility)
    inp = (
        inpatient.inpatient_monthly_history(stays, tables["profiles"], tables["facilities"], facility)
        .where((F.col("year") == F.col("report_year")) & (F.col("month") == F.col("report_month")))
        .select("facility_code", "year", "month", *INPATIENT_COLUMNS)
    )
    lb = lab.lab_monthly_history(reqs, tables["facilities"], facility).select(
        "facility_code", "year", "month", *LAB_COLUMNS
    )
    keys = ["facility_code", "year", "month"]
    return op.join(inp, keys, "left").join(lb, keys, "left")


def facility_snapshot_backfill(
    spark: SparkSession, tables: Mapping[str, DataFrame], start_day, end_day, facility: int | None = None
) -> DataFrame:
    """The snapshots of every day in ``[start_day, end_day]`` in one plan.

    A day's snapshot depends only on its month, so each report month is
    computed once from the history reports, restricted to the months the
    range needs, and joined to the range's days on the report month.  The
    days table has one row per day of the range, a bound known before the
    job runs, so it is broadcast.
    """
    days = days_between(start_day, end_day)
    calendar = spark.range(1).select(
        F.explode(F.sequence(date_lit(days[0]), date_lit(days[-1]), F.expr("INTERVAL 1 DAY"))).alias("snapshot_date")
    )
    report = F.add_months(F.trunc("snapshot_date", "month"), -1)
    calendar = calendar.select("snapshot_date", F.year(report).alias("year"), F.month(report).alias("month"))
    return as_stats_rows(_month_statistics(tables, days[0], days[-1], facility).join(F.broadcast(calendar), ["year", "month"]))


def monthly_final_stats(snapshots: DataFrame) -> DataFrame:
    """Per facility and report month, the snapshot row with the latest snapshot day."""
    latest = snapshots.groupBy("facility_code", "year", "month").agg(
        F.max_by(F.struct(*STATS_COLUMNS), F.col("snapshot_date")).alias("_row")
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in STATS_COLUMNS])


def _stage_report(spark: SparkSession, report: DataFrame, staging_dir: str) -> tuple[DataFrame, tuple]:
    """Stage report rows as text with one header line and read them back typed.

    The facility code and name of the first row by code, which label the
    run's log row, are observed while the rows are written, so no further
    job reads them.
    """
    from pyspark.sql import Observation

    seen = Observation("labels")
    first = F.min_by(F.struct("facility_code", "facility_name"), F.col("facility_code")).alias("first")
    csv_stage_write(report.observe(seen, first), staging_dir)
    label = seen.get.get("first")
    labels = (label["facility_code"], label["facility_name"]) if label is not None else (None, None)
    return csv_stage_read(spark, staging_dir, report.schema), labels


def outpatient_report_load(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    stats: StatsTable,
    log: RunLog,
    run_dir: str,
    as_of,
    facility: int | None = None,
    job: str = "outpatient_monthly",
) -> DataFrame:
    """Insert last month's outpatient report as the day's snapshot rows.

    A run for all facilities makes the report the whole day, so facilities that left it
    go; a run for one facility replaces that facility's row.  The figures that the
    inpatient and lab jobs filled in are kept, and so are all other days.  Returns the
    day's rows after the run.
    """
    as_of = as_datetime(as_of)
    day = as_of.date()
    try:
        report = as_stats_rows(
            outpatient.outpatient_monthly(tables["visits"], tables["visits_archive"], tables["facilities"], as_of, facility),
            day,
        )
        staged, labels = _stage_report(
            spark, report, f"{run_dir}/staging/outpatient-{day:%Y%m%d}-{uuid.uuid4().hex[:8]}"
        )
        if stats.has_day(day):
            held, keys = stats.read_day(day), ["facility_code", "year", "month"]
            others = held.where(~F.col("facility_code").eqNullSafe(F.lit(facility))) if facility is not None else held.limit(0)
            filled = held.select(*keys, *INPATIENT_COLUMNS, *LAB_COLUMNS).dropDuplicates(keys)
            loaded = staged.drop(*INPATIENT_COLUMNS, *LAB_COLUMNS).join(filled, keys, "left")
            stats.replace_held(as_stats_rows(loaded).unionByName(others), [day])
        else:
            stats.replace_days(staged, reads_table=False)
        log.success(job, "load_report", as_of, *labels)
    except Exception as exc:
        log.failure(job, "load_report", as_of, f"{type(exc).__name__}: {exc}")
        raise
    return stats.read_day(day)


def _update_day(
    spark: SparkSession,
    stats: StatsTable,
    log: RunLog,
    run_dir: str,
    as_of,
    updates: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] | None,
    order_by: Sequence[str] | None,
    job: str,
) -> DataFrame:
    as_of = as_datetime(as_of)
    day = as_of.date()
    try:
        staged, labels = _stage_report(spark, updates, f"{run_dir}/staging/{job}-{day:%Y%m%d}-{uuid.uuid4().hex[:8]}")
        if stats.has_day(day):
            target_day = stats.read_day(day)
            if keys:
                new_day = update_keyed(target_day, staged, columns, keys, order_by)
            else:
                new_day = update_unkeyed(target_day, staged, columns, order_by or columns)
            stats.replace_days(new_day)
        log.success(job, "load_report", as_of, *labels)
    except Exception as exc:
        log.failure(job, "load_report", as_of, f"{type(exc).__name__}: {exc}")
        raise
    return stats.read()


def inpatient_report_update(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    stats: StatsTable,
    log: RunLog,
    run_dir: str,
    as_of,
    facility: int | None = None,
    keys: Sequence[str] | None = ("facility_code", "year", "month"),
    job: str = "inpatient_monthly",
) -> DataFrame:
    """Fill the day's rows with last month's admissions, discharges and summaries.

    Keyed on facility, year and month by default.  With ``keys=None`` every
    row of the day takes the values of the last report row by month, the
    unkeyed behaviour of the original job.
    """
    updates = inpatient.inpatient_monthly(tables["stays"], tables["profiles"], tables["facilities"], as_of, facility)
    return _update_day(
        spark, stats, log, run_dir, as_of, updates, INPATIENT_COLUMNS, keys,
        None if keys else ["month", "year"], job,
    )


def lab_report_update(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    stats: StatsTable,
    log: RunLog,
    run_dir: str,
    as_of,
    facility: int | None = None,
    job: str = "lab_monthly",
) -> DataFrame:
    """Fill the day's rows with last month's requests, samples and results, by facility."""
    updates = lab.lab_monthly(tables["requisitions"], tables["facilities"], as_of, facility)
    return _update_day(spark, stats, log, run_dir, as_of, updates, LAB_COLUMNS, ["facility_code"], None, job)


def write_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], stats: StatsTable, log: RunLog, as_of, facility: int | None = None
) -> DataFrame:
    """Write the day's full snapshot partition and log the run."""
    as_of = as_datetime(as_of)
    try:
        snap = facility_snapshot(tables, as_of, facility)
        stats.replace_range(snap, as_of.date(), as_of.date(), facility)
        log.success("facility_snapshot", "write_snapshot", as_of)
    except Exception as exc:
        log.failure("facility_snapshot", "write_snapshot", as_of, f"{type(exc).__name__}: {exc}")
        raise
    return stats.read_day(as_of.date())


def write_backfill(
    spark: SparkSession, tables: Mapping[str, DataFrame], stats: StatsTable, start_day, end_day, facility: int | None = None
) -> DataFrame:
    """Replace the partitions of every day in the range; rerunning is idempotent."""
    stats.replace_range(facility_snapshot_backfill(spark, tables, start_day, end_day, facility), start_day, end_day, facility)
    lo, hi = as_date(start_day), as_date(end_day)
    return stats.read().where((F.col("snapshot_date") >= date_lit(lo)) & (F.col("snapshot_date") <= date_lit(hi)))


def daily_statistics_run(
    spark: SparkSession, tables: Mapping[str, DataFrame], stats: StatsTable, log: RunLog, run_dir: str, start_day, end_day
) -> DataFrame:
    """Run the outpatient, inpatient and lab jobs for every day in turn, as a scheduler would.

    Returns the rows of those days, each with the figures of all three jobs.
    """
    for day in days_between(start_day, end_day):
        for job in (outpatient_report_load, inpatient_report_update, lab_report_update):
            job(spark, tables, stats, log, run_dir, day)
    return stats.read().where(F.col("snapshot_date").between(date_lit(start_day), date_lit(end_day)))


def lost_reports(task_runs: DataFrame) -> DataFrame:
    """``facility_code`` and ``snapshot_date`` where a report task failed and never succeeded.

    Run times are UTC; the day is that of the facilities, 5 hours 30 minutes ahead.
    """
    local_day = F.to_date(F.col("run_ts") + F.expr("INTERVAL '05:30' HOUR TO MINUTE"))
    state = lambda name: F.max(F.coalesce(F.col("state") == name, F.lit(False)))
    return (
        task_runs.where(F.col("dag_id").isin(*REPORT_JOBS) & F.col("facility_code").isNotNull() & F.col("run_ts").isNotNull())
        .groupBy(F.col("facility_code").cast("int").alias("facility_code"), local_day.alias("snapshot_date"), "dag_id", "task_id")
        .agg(state("failed").alias("failed"), state("success").alias("succeeded"))
        .where("failed and not succeeded")
        .select("facility_code", "snapshot_date")
        .distinct()
    )


def failed_run_recovery(spark: SparkSession, tables: Mapping[str, DataFrame], stats: StatsTable) -> DataFrame:
    """Rebuild the statistics rows of the facilities and days whose report jobs were lost.

    All lost days are computed in one plan, from the months they report.  A facility
    without visits in that month gets no row.  Returns the rebuilt rows.
    """
    lost = parquet_stage_write(lost_reports(tables["task_runs"]), f"{stats.staging_root}/lost-{uuid.uuid4().hex[:12]}")
    first, last = lost.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if first is None:
        return stats.read().limit(0)
    report = F.add_months(F.trunc("snapshot_date", "month"), -1)
    wanted = lost.select("facility_code", "snapshot_date", F.year(report).alias("year"), F.month(report).alias("month"))
    stats.replace_rows(_month_statistics(tables, first, last).join(wanted, ["facility_code", "year", "month"]), lost)
    return stats.read().join(lost, ["facility_code", "snapshot_date"], "left_semi")


_OUTPATIENT = outpatient.OUTPATIENT_MONTHLY_SQL
_OUTPATIENT_DAY_BEFORE = _OUTPATIENT.replace("{as_of}", "({as_of} - INTERVAL 1 DAY)")
_NULL_INPATIENT = "CAST(NULL AS BIGINT) AS admissions, CAST(NULL AS BIGINT) AS discharges, CAST(NULL AS BIGINT) AS summaries"
_NULL_LAB = "CAST(NULL AS BIGINT) AS requests, CAST(NULL AS BIGINT) AS samples, CAST(NULL AS BIGINT) AS results"
_VISIT_COLS = "facility_code, facility_name, new_visits, returning_visits, total_visits, rx_visits, month, year"

# Check query: the day's statistics rows after the outpatient load.
OUTPATIENT_REPORT_LOAD_SQL = (
    "WITH op AS ("
    + _OUTPATIENT
    + f""")
SELECT {_VISIT_COLS}, {_NULL_INPATIENT}, {_NULL_LAB}, CAST({{as_of}} AS DATE) AS snapshot_date FROM op
"""
)

_TWO_DAYS = (
    "today AS (" + _OUTPATIENT + "), day_before AS (" + _OUTPATIENT_DAY_BEFORE + ")"
)
_DAY_BEFORE_ROWS = f"""
UNION ALL
SELECT {_VISIT_COLS}, {_NULL_INPATIENT}, {_NULL_LAB}, CAST({{as_of}} - INTERVAL 1 DAY AS DATE) AS snapshot_date
FROM day_before
"""

# Check query: both days' rows after the keyed inpatient update of the run day.
INPATIENT_REPORT_UPDATE_SQL = (
    "WITH "
    + _TWO_DAYS
    + ", inp AS ("
    + inpatient.INPATIENT_MONTHLY_SQL
    + f""")
SELECT t.facility_code, t.facility_name, t.new_visits, t.returning_visits, t.total_visits, t.rx_visits,
       t.month, t.year, i.admissions, i.discharges, i.summaries, {_NULL_LAB},
       CAST({{as_of}} AS DATE) AS snapshot_date
FROM today t LEFT JOIN inp i ON t.facility_code = i.facility_code AND t.year = i.year AND t.month = i.month
"""
    + _DAY_BEFORE_ROWS
)

# Check query: both days' rows after the lab update of the run day.
LAB_REPORT_UPDATE_SQL = (
    "WITH "
    + _TWO_DAYS
    + ", lb AS ("
    + lab.LAB_MONTHLY_SQL
    + f""")
SELECT t.facility_code, t.facility_name, t.new_visits, t.returning_visits, t.total_visits, t.rx_visits,
       t.month, t.year, {_NULL_INPATIENT}, l.requests, l.samples, l.results,
       CAST({{as_of}} AS DATE) AS snapshot_date
FROM today t LEFT JOIN lb l ON t.facility_code = l.facility_code
"""
    + _DAY_BEFORE_ROWS
)

# Check query: both days' rows after the unkeyed update, where every row of
# the run day takes the counts of the last report row by month of one facility.
UPDATE_CURRENT_DAY_UNKEYED_SQL = (
    "WITH "
    + _TWO_DAYS
    + ", inp AS ("
    + inpatient.INPATIENT_MONTHLY_SQL.replace("{facility}", "{update_facility}")
    + f"""), winner AS (SELECT * FROM inp ORDER BY month DESC, year DESC LIMIT 1)
SELECT t.facility_code, t.facility_name, t.new_visits, t.returning_visits, t.total_visits, t.rx_visits,
       t.month, t.year, w.admissions, w.discharges, w.summaries, {_NULL_LAB},
       CAST({{as_of}} AS DATE) AS snapshot_date
FROM today t LEFT JOIN winner w ON TRUE
"""
    + _DAY_BEFORE_ROWS
)

# Check query: the day's wide snapshot rows.
FACILITY_SNAPSHOT_SQL = (
    "WITH op AS ("
    + _OUTPATIENT
    + "), inp AS ("
    + inpatient.INPATIENT_MONTHLY_SQL
    + "), lb AS ("
    + lab.LAB_MONTHLY_SQL
    + """)
SELECT o.facility_code, o.facility_name, o.new_visits, o.returning_visits, o.total_visits, o.rx_visits,
       o.month, o.year, i.admissions, i.discharges, i.summaries, l.requests, l.samples, l.results,
       CAST({as_of} AS DATE) AS snapshot_date
FROM op o
LEFT JOIN inp i ON o.facility_code = i.facility_code AND o.year = i.year AND o.month = i.month
LEFT JOIN lb l ON o.facility_code = l.facility_code
"""
)

# Check query: the snapshots of every day of a range.
FACILITY_SNAPSHOT_BACKFILL_SQL = (
    "WITH op AS ("
    + outpatient.OUTPATIENT_MONTHLY_HISTORY_SQL
    + "), inp AS ("
    + inpatient.INPATIENT_MONTHLY_HISTORY_SQL
    + "), lb AS ("
    + lab.LAB_MONTHLY_HISTORY_SQL
    + """), days AS (
  SELECT CAST(d AS DATE) AS snapshot_date,
         CAST(year(date_trunc('month', d) - INTERVAL 1 MONTH) AS INTEGER) AS year,
         CAST(month(date_trunc('month', d) - INTERVAL 1 MONTH) AS INTEGER) AS month
  FROM generate_series(CAST({start_day} AS TIMESTAMP), CAST({end_day} AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)
SELECT o.facility_code, o.facility_name, o.new_visits, o.returning_visits, o.total_visits, o.rx_visits,
       o.month, o.year, i.admissions, i.discharges, i.summaries, l.requests, l.samples, l.results,
       d.snapshot_date
FROM op o
JOIN days d ON o.year = d.year AND o.month = d.month
LEFT JOIN inp i ON o.facility_code = i.facility_code AND i.report_year = o.year AND i.report_month = o.month
                AND i.year = o.year AND i.month = o.month
LEFT JOIN lb l ON o.facility_code = l.facility_code AND l.year = o.year AND l.month = o.month
WHERE {facility} IS NULL OR o.facility_code = {facility}
"""
)

# Check query: per facility and report month, the latest snapshot of a range.
MONTHLY_FINAL_STATS_SQL = (
    "WITH bf AS ("
    + FACILITY_SNAPSHOT_BACKFILL_SQL
    + """)
SELECT * FROM bf
QUALIFY row_number() OVER (PARTITION BY facility_code, year, month ORDER BY snapshot_date DESC) = 1
"""
)

# Check query: the snapshot rows of facilities and days whose report tasks failed and never succeeded.
FAILED_RUN_RECOVERY_SQL = (
    "WITH bf AS ("
    + FACILITY_SNAPSHOT_BACKFILL_SQL
    + """), tasks AS (
  SELECT facility_code, CAST(run_ts + INTERVAL 330 MINUTE AS DATE) AS snapshot_date
  FROM task_runs
  WHERE dag_id IN ('outpatient_monthly', 'inpatient_monthly', 'lab_monthly')
  GROUP BY 1, 2, dag_id, task_id
  HAVING count(*) FILTER (state = 'failed') > 0 AND count(*) FILTER (state = 'success') = 0
)
SELECT bf.* FROM bf SEMI JOIN tasks USING (facility_code, snapshot_date)
"""
)
