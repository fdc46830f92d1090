"""Runnable jobs: each takes a Spark session and the folder of source tables.

These are the entry points a scheduler calls (``spark-submit`` plus a call of
one function).  Run parameters come from the session configuration, so a
deployment sets them with ``--conf``:

* ``medtally.as_of``: the run time (report jobs report the month before it);
* ``medtally.facility``: one facility code, or unset for every facility;
* ``medtally.lookback``: the copy window, such as ``10 minutes``;
* ``medtally.start_day`` / ``medtally.end_day``: a backfill range (default: today);
* ``medtally.daily_start`` / ``medtally.daily_end``: the days of a run of all daily jobs;
* ``medtally.archive_cutoff``: visits entered before it move to the archive (default: this year's start);
* ``medtally.sync_start`` / ``medtally.sync_end``: the copy backfill's range (default: the day up to now);
* ``medtally.run_times``: the run times of incremental copies, separated by commas;
* ``medtally.update_facility``: the facility whose rows the unkeyed update takes;
* ``medtally.output``: where jobs write tables, logs and staging (default: a
  fresh run folder under ``spark.checkpoint.dir``);
* ``medtally.max_files_per_trigger``: how many new source files a stream
  takes per micro-batch (default: 1000).

Without settings a job runs at the current time, for all facilities, with the copy
job's 10-minute window.  ``RUN_PARAMETERS`` holds such defaults for the whole process;
a caller that wants reproducible runs, such as a set of example queries, fixes a run
time there once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally import config
from medtally.functions.dates import as_date, as_datetime, as_interval, run_clock
from medtally.functions.values import decimal_to_double, empty_to_null
from medtally.operators.relational import first_row, union_live_archive
from medtally.plans import (
    admissions,
    archiving,
    audit,
    continuity,
    forecast,
    inpatient,
    lab,
    outpatient,
    periods,
    quality,
    registry,
    repair,
    snapshot,
    sync,
)
from medtally.plans.runlog import RunLog
from medtally.session import new_run_dir
from medtally.sources.sinks import fanout_write as write_all
from medtally.sources.staging import csv_stage_read, csv_stage_write
from medtally.sources.tables import SourceTables
from medtally.streaming import counts as stream_counts
from medtally.streaming import sync as stream_sync

#: Values of run parameters that the session configuration does not set.
RUN_PARAMETERS = {
    "lookback": config.DEFAULT_LOOKBACK,
    "sync_window": config.DEFAULT_LOOKBACK,
    # Bounds a stream's first batch, which would otherwise read the whole table at once.
    "max_files_per_trigger": 1000,
}


def param(spark: SparkSession, name: str, default=None):
    """A run parameter from the session configuration, else from ``RUN_PARAMETERS``, else ``default``."""
    value = spark.conf.get(f"medtally.{name}", None)
    value = RUN_PARAMETERS.get(name) if value in (None, "") else value
    return default if value is None else value


def _as_of(spark):
    return run_clock(param(spark, "as_of"))


def _days(spark, first: str = "start_day", last: str = "end_day"):
    """The days of a range, which is the run day alone unless set."""
    today = _as_of(spark)
    return as_date(param(spark, first, today)), as_date(param(spark, last, today))


def _facility(spark, name: str = "facility"):
    value = param(spark, name)
    return None if value in (None, "", "null") else int(value)


def _lookback(spark):
    return as_interval(param(spark, "lookback"))


def _files_per_trigger(spark):
    value = param(spark, "max_files_per_trigger")
    return None if value in (None, "") else int(value)


def _output(spark: SparkSession, job: str) -> str:
    base = spark.conf.get("medtally.output", None)
    return f"{base.rstrip('/')}/{job}" if base else new_run_dir(spark, job)


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _sources(tables: SourceTables) -> dict[str, DataFrame]:
    return {name: tables.read(name) for name in config.SOURCE_TABLES if tables.exists(name)}


# Reports ---------------------------------------------------------------


def outpatient_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last month's new, returning, total and prescription visits per facility (month's last day left out)."""
    t = _tables(spark, source_dir)
    return outpatient.outpatient_monthly(t["visits"], t["visits_archive"], t["facilities"], _as_of(spark), _facility(spark))


def outpatient_monthly_full_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outpatient report with the previous month's last day included."""
    t = _tables(spark, source_dir)
    return outpatient.outpatient_monthly(
        t["visits"], t["visits_archive"], t["facilities"], _as_of(spark), _facility(spark), include_last_day=True
    )


def outpatient_monthly_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outpatient report split by department."""
    t = _tables(spark, source_dir)
    return outpatient.outpatient_monthly(
        t["visits"], t["visits_archive"], t["facilities"], _as_of(spark), _facility(spark), by=["dept_code"]
    )


def outpatient_monthly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outpatient report for every month of the data at once."""
    t = _tables(spark, source_dir)
    return outpatient.outpatient_monthly_history(t["visits"], t["visits_archive"], t["facilities"])


def outpatient_yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sums of the monthly outpatient reports, with the number of months summed."""
    return outpatient.outpatient_yearly_totals(outpatient_monthly_history(spark, source_dir))


def outpatient_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outpatient visit counts per facility and entry day over the whole history."""
    t = _tables(spark, source_dir)
    return outpatient.outpatient_daily_counts(t["visits"], t["visits_archive"])


def distinct_patients_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct outpatients per facility and calendar month."""
    t = _tables(spark, source_dir)
    return outpatient.distinct_patients_monthly(t["visits"], t["visits_archive"])


def distinct_patients_monthly_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct outpatients per facility and month, for large histories."""
    t = _tables(spark, source_dir)
    return outpatient.distinct_patients_monthly_approx(t["visits"], t["visits_archive"])


def first_row_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facility code and name that label an outpatient run's log rows."""
    return first_row(outpatient_monthly(spark, source_dir), ["facility_code"], ["facility_code", "facility_name"])


def lab_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last month's lab requests, collected samples and validated results per facility."""
    t = _tables(spark, source_dir)
    return lab.lab_monthly(t["requisitions"], t["facilities"], _as_of(spark), _facility(spark))


def lab_monthly_by_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lab report split by test code."""
    t = _tables(spark, source_dir)
    return lab.lab_monthly(t["requisitions"], t["facilities"], _as_of(spark), _facility(spark), by=["test_code"])


def lab_monthly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lab report for every month of request times."""
    t = _tables(spark, source_dir)
    return lab.lab_monthly_history(t["requisitions"], t["facilities"])


def lab_report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month's lab figures at the end of each day on which they changed.

    With ``medtally.change_day`` set, only that day's changes are added to the stored history.
    """
    t = _tables(spark, source_dir)
    changes = lab.lab_changes(t["requisitions"], t["facilities"], param(spark, "change_day"))
    return lab.store_revisions(changes, f"{_output(spark, 'lab_report_revisions')}/lab_history")


def lab_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab requests, samples and results per facility and request day."""
    return lab.lab_daily_counts(_tables(spark, source_dir)["requisitions"])


def lab_turnaround_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request-to-result hours per facility, test and request month."""
    return lab.lab_turnaround_monthly(_tables(spark, source_dir)["requisitions"])


def lab_turnaround_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile request-to-result hours per facility and test."""
    return lab.lab_turnaround_percentiles(_tables(spark, source_dir)["requisitions"])


def length_of_stay_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharged admissions and their length of stay per facility and discharge month."""
    return inpatient.length_of_stay_monthly(_tables(spark, source_dir)["stays"])


def lab_distinct_requisitions_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last month's distinct requisitions, with how many have a sample and how many are fully reported."""
    t = _tables(spark, source_dir)
    return lab.lab_distinct_requisitions_monthly(t["requisitions"], _as_of(spark), _facility(spark))


def admissions_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct admissions entered last month, by admission month."""
    return inpatient.admissions_monthly(_tables(spark, source_dir)["stays"], _as_of(spark), _facility(spark))


def discharges_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge rows entered last month, by discharge month."""
    return inpatient.discharges_monthly(_tables(spark, source_dir)["stays"], _as_of(spark), _facility(spark))


def discharge_summaries_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct discharges entered last month that have a final summary."""
    t = _tables(spark, source_dir)
    return inpatient.discharge_summaries_monthly(t["stays"], t["profiles"], _as_of(spark), _facility(spark))


def inpatient_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last month's admissions, discharges, summaries and summary percentage."""
    t = _tables(spark, source_dir)
    return inpatient.inpatient_monthly(t["stays"], t["profiles"], t["facilities"], _as_of(spark), _facility(spark))


def inpatient_monthly_full_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inpatient report with the previous month's last day included."""
    t = _tables(spark, source_dir)
    return inpatient.inpatient_monthly(
        t["stays"], t["profiles"], t["facilities"], _as_of(spark), _facility(spark), include_last_day=True
    )


def inpatient_monthly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inpatient report for every report month at once."""
    t = _tables(spark, source_dir)
    return inpatient.inpatient_monthly_history(t["stays"], t["profiles"], t["facilities"])


def discharges_without_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharges entered last month that still lack a final summary, for records staff."""
    t = _tables(spark, source_dir)
    return inpatient.discharges_without_summary(t["stays"], t["profiles"], _as_of(spark), _facility(spark))


def summary_compliance_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of discharges with a final summary per facility, department and month."""
    t = _tables(spark, source_dir)
    return inpatient.summary_compliance_by_department(t["stays"], t["profiles"])


def bed_occupancy_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients in bed per facility, ward and day over the whole history."""
    return continuity.bed_occupancy_daily(_tables(spark, source_dir)["stays"])


def readmissions_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ended admissions per facility and month, and those followed by another within 30 days."""
    return continuity.readmissions_monthly(_tables(spark, source_dir)["stays"])


def entry_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which a facility entered no visits, stays or lab requests."""
    t = _tables(spark, source_dir)
    return continuity.entry_gaps(t["visits"], t["visits_archive"], t["stays"], t["requisitions"])


def entry_count_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a facility entered unusually few or many visits, stays or lab requests."""
    t = _tables(spark, source_dir)
    return continuity.entry_count_outliers(t["visits"], t["visits_archive"], t["stays"], t["requisitions"])


def bed_occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected patients in bed per ward for the week after the latest admission date."""
    return forecast.bed_occupancy_forecast(_tables(spark, source_dir)["stays"])


def late_entry_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays and lab requests per facility and month so far, and as expected once late entries are in."""
    t = _tables(spark, source_dir)
    return forecast.late_entry_projection(t["stays"], t["requisitions"])


def lab_requests_by_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab tests of each admission, and how many had no result at discharge."""
    t = _tables(spark, source_dir)
    return admissions.lab_requests_by_stay(t["stays"], t["requisitions"])


def admissions_for_publication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission counts without small groups; the number withheld is written beside them."""
    t = _tables(spark, source_dir)
    out, staging = _output(spark, "admissions_for_publication"), new_run_dir(spark, "admissions_for_publication")
    published, withheld = admissions.admissions_for_publication(t["stays"], t["patients"], staging)
    _replaced(spark.createDataFrame([(withheld,)], "withheld bigint"), f"{out}/withheld", _as_of(spark))
    return published


def distinct_patients_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct outpatients per facility for every period of whole months, from stored daily sketches."""
    t = _tables(spark, source_dir)
    path = f"{_output(spark, 'distinct_patients_any_period')}/daily_patients"
    stored = periods.store_daily_patients(periods.daily_patients(t["visits"], t["visits_archive"]), path)
    return periods.distinct_patients(stored, periods.month_periods(stored))


def patient_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of registry entries that probably describe the same person."""
    return registry.patient_links(_tables(spark, source_dir)["patients"], new_run_dir(spark, "patient_links"))


# Data quality -----------------------------------------------------------


def visits_live_archive_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits stored in both the live and the archive table (counted twice by the reports)."""
    t = _tables(spark, source_dir)
    return quality.visits_live_archive_overlap(t["visits"], t["visits_archive"])


def visits_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated visit rows within each table."""
    t = _tables(spark, source_dir)
    return quality.visits_repeated_rows(t["visits"], t["visits_archive"])


def unknown_facility_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table whose facility code the dimension lacks (dropped by joined reports)."""
    t = _tables(spark, source_dir)
    names = ["visits", "visits_archive", "stays", "profiles", "requisitions", "patients", "task_runs"]
    return quality.unknown_facility_rows(t["facilities"], {n: t[n] for n in names})


def stays_multi_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions recorded under more than one department."""
    return quality.stays_multi_department(_tables(spark, source_dir)["stays"])


def stay_time_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay rows with impossible or missing values, one row per reason."""
    return quality.stay_time_anomalies(_tables(spark, source_dir)["stays"])


def lab_time_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab rows whose times contradict the request, sample and result order."""
    return quality.lab_time_anomalies(_tables(spark, source_dir)["requisitions"])


def late_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows entered after their event's month had closed, per table, facility and month."""
    t = _tables(spark, source_dir)
    return quality.late_entries(t["stays"], t["requisitions"])


def union_live_archive_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live and archived visits read as one table, every row kept."""
    t = _tables(spark, source_dir)
    return union_live_archive(t["visits"], t["visits_archive"])


# Run logs ---------------------------------------------------------------


def run_success_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append success log rows for the outcome table and return what was appended."""
    rows = audit.run_success_log(_tables(spark, source_dir)["task_runs"])
    return _replaced(rows, f"{_output(spark, 'run_success_log')}/run_success", _as_of(spark))


def run_failure_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append failure log rows for the outcome table and return what was appended."""
    rows = audit.run_failure_log(_tables(spark, source_dir)["task_runs"])
    return _replaced(rows, f"{_output(spark, 'run_failure_log')}/run_failure", _as_of(spark))


def failed_task_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome counts and last failure per job and task."""
    return audit.failed_task_summary(_tables(spark, source_dir)["task_runs"])


def run_outcome_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily success, failure and other counts per job."""
    return audit.run_outcome_daily(_tables(spark, source_dir)["task_runs"])


# Statistics table jobs ----------------------------------------------------


def _stats_output(spark: SparkSession, job: str) -> str:
    """The daily jobs fill one statistics table; runs without an output folder have their own."""
    base = spark.conf.get("medtally.output", None)
    return f"{base.rstrip('/')}/statistics" if base else new_run_dir(spark, job)


def _stats(spark: SparkSession, out: str) -> tuple[snapshot.StatsTable, RunLog]:
    return snapshot.StatsTable(spark, f"{out}/facility_stats", f"{out}/staging"), RunLog(spark, f"{out}/logs")


def outpatient_report_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert last month's outpatient report as today's statistics rows; returns the day's rows."""
    out = _stats_output(spark, "outpatient_report_load")
    stats, log = _stats(spark, out)
    return snapshot.outpatient_report_load(spark, _tables(spark, source_dir), stats, log, out, _as_of(spark), _facility(spark))


def _loaded_target(spark: SparkSession, tables, out: str):
    """The statistics table with today's outpatient rows; days already there are left alone.

    A run without an output folder gets the day before as well, which shows that
    an update leaves other days alone.
    """
    stats, log = _stats(spark, out)
    as_of = _as_of(spark)
    days = [as_of] if spark.conf.get("medtally.output", None) else [as_of - timedelta(days=1), as_of]
    for day in days:
        if stats.has_day(day.date()):
            continue
        snapshot.outpatient_report_load(spark, tables, stats, log, out, day, None)
    return stats, log, as_of


def inpatient_report_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill today's statistics rows with last month's inpatient counts, keyed on facility and month."""
    out = _stats_output(spark, "inpatient_report_update")
    t = _tables(spark, source_dir)
    stats, log, as_of = _loaded_target(spark, t, out)
    return snapshot.inpatient_report_update(spark, t, stats, log, out, as_of, None)


def lab_report_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill today's statistics rows with last month's lab counts, keyed on facility."""
    out = _stats_output(spark, "lab_report_update")
    t = _tables(spark, source_dir)
    stats, log, as_of = _loaded_target(spark, t, out)
    return snapshot.lab_report_update(spark, t, stats, log, out, as_of, None)


def update_current_day_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed update of today's rows from the inpatient report; every target row returned."""
    out = _stats_output(spark, "update_current_day_keyed")
    t = _tables(spark, source_dir)
    stats, log, as_of = _loaded_target(spark, t, out)
    return snapshot.inpatient_report_update(spark, t, stats, log, out, as_of, None, job="inpatient_keyed_update")


def update_current_day_unkeyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original unkeyed update: every row of today takes the last inpatient row by month."""
    out = _stats_output(spark, "update_current_day_unkeyed")
    t = _tables(spark, source_dir)
    stats, log, as_of = _loaded_target(spark, t, out)
    return snapshot.inpatient_report_update(
        spark, t, stats, log, out, as_of, _facility(spark, "update_facility"), keys=None,
        job="inpatient_unkeyed_update",
    )


def facility_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write today's wide statistics rows (outpatient, inpatient, lab) in one plan."""
    out = _stats_output(spark, "facility_snapshot")
    stats, log = _stats(spark, out)
    return snapshot.write_snapshot(spark, _tables(spark, source_dir), stats, log, _as_of(spark), _facility(spark))


def facility_snapshot_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the daily snapshots of a day range, one partition per day."""
    out = _stats_output(spark, "facility_snapshot_backfill")
    stats, _ = _stats(spark, out)
    return snapshot.write_backfill(
        spark, _tables(spark, source_dir), stats, *_days(spark), _facility(spark),
    )


def monthly_final_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last snapshot of each facility and report month over a backfilled range."""
    out = _stats_output(spark, "monthly_final_stats")
    stats, _ = _stats(spark, out)
    snapshots = snapshot.write_backfill(
        spark, _tables(spark, source_dir), stats, *_days(spark), None
    )
    return snapshot.monthly_final_stats(snapshots)


def daily_statistics_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the outpatient, inpatient and lab jobs day after day on one statistics table."""
    out = _stats_output(spark, "daily_statistics_run")
    stats, log = _stats(spark, out)
    return snapshot.daily_statistics_run(
        spark, _tables(spark, source_dir), stats, log, out, *_days(spark, "daily_start", "daily_end")
    )


def failed_run_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the statistics rows of facilities and days whose report jobs failed for good."""
    stats, _ = _stats(spark, _stats_output(spark, "failed_run_recovery"))
    return snapshot.failed_run_recovery(spark, _tables(spark, source_dir), stats)


def archive_old_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the live and archive visits as they are after old visits have moved; returns both.

    The source tables stay as they are, so a run that was stopped can be repeated.
    """
    t, as_of = _tables(spark, source_dir), _as_of(spark)
    cutoff = param(spark, "archive_cutoff", datetime(as_of.year, 1, 1))
    moved = archiving.archive_old_visits(t["visits"], t["visits_archive"], cutoff, as_of)
    out = _output(spark, "archive_old_visits")
    live, archive = (_replaced(df, f"{out}/{name}", as_of) for df, name in zip(moved, ("visits", "visits_archive"), strict=True))
    named = lambda df, name: df.select(F.lit(name).alias("table_name"), *live.columns, "archived_ts")
    live_rows = live.withColumn("archived_ts", F.lit(None).cast(archive.schema["archived_ts"].dataType))
    return named(live_rows, "visits").unionByName(named(archive, "visits_archive"))


# Catalog and copy jobs ------------------------------------------------------


def catalog_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct tables the copy job must process."""
    return sync.catalog_tables(_tables(spark, source_dir)["sync_catalog"])


def catalog_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered target columns of each catalog table for the copy scope."""
    return sync.catalog_columns(_tables(spark, source_dir)["sync_catalog"], config.SYNC_SCOPE)


def catalog_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog name, whether the copy job can process it and why not."""
    t = _tables(spark, source_dir)
    counts = {name: len(df.columns) for name, df in _sources(t).items()}
    return sync.catalog_validation(t["sync_catalog"], counts)


def recent_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in the trailing copy window per listed table (the gate that skips empty tables)."""
    t = _tables(spark, source_dir)
    return sync.recent_row_counts(t["sync_catalog"], _sources(t), _as_of(spark), _lookback(spark))


def sync_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a daily midnight copy with a 10-minute look-back reaches and misses."""
    t = _tables(spark, source_dir)
    return sync.sync_coverage_gaps(t["sync_catalog"], _sources(t))


def recent_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All columns of the patients rows entered in the trailing window."""
    return sync.recent_rows(_tables(spark, source_dir)["patients"], _as_of(spark), _lookback(spark))


def _catalog_list(catalog: DataFrame, table: str, width: int) -> list[str]:
    """The column list that the copy job uses for ``table``."""
    for entry in sync.catalog_plan(catalog, {table: width}):
        if entry.table_name == table and entry.status is None:
            return entry.columns
    raise ValueError(f"{table!r} has no column list of {width} names in scope {config.SYNC_SCOPE}")


def _replaced(rows: DataFrame, path: str, run) -> DataFrame:
    """Write ``rows`` as the whole output of one run and read them back; a rerun replaces them."""
    path = f"{path}/run={sync.window_key(run)}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_by_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the patients window, shaped by its catalog column list, to a target."""
    t, as_of = _tables(spark, source_dir), _as_of(spark)
    columns = _catalog_list(t["sync_catalog"], "patients", len(t["patients"].columns))
    shaped = sync.append_by_catalog(sync.recent_rows(t["patients"], as_of, _lookback(spark)), columns)
    return _replaced(shaped, f"{_output(spark, 'append_by_catalog')}/patients", as_of)


def empty_to_null_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with empty strings turned into nulls, nothing trimmed."""
    return empty_to_null(_tables(spark, source_dir)["patients"])


def decimal_to_double_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient balances converted to doubles (opt-in, loses digits past about 15)."""
    return decimal_to_double(_tables(spark, source_dir)["patients"].select("patient_id", "balance_amount"))


def staging_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients staged as delimited text with a header and read back unchanged."""
    patients = _tables(spark, source_dir)["patients"]
    path = f"{new_run_dir(spark, 'staging_roundtrip')}/patients-csv"
    csv_stage_write(patients, path)
    return csv_stage_read(spark, path, patients.schema)


def staging_load_to_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the patients window as text, then load it as the copy loader does."""
    t, as_of = _tables(spark, source_dir), _as_of(spark)
    patients = t["patients"]
    staging = f"{new_run_dir(spark, 'staging_load_to_target')}/patients"
    csv_stage_write(sync.recent_rows(patients, as_of, _lookback(spark)), staging)
    columns = _catalog_list(t["sync_catalog"], "patients", len(patients.columns))
    loaded = sync.append_by_catalog(csv_stage_read(spark, staging, patients.schema), columns)
    return _replaced(loaded, f"{_output(spark, 'staging_load_to_target')}/target/patients", as_of)


def fanout_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the patients window to both targets and return their contents."""
    t, as_of = _tables(spark, source_dir), _as_of(spark)
    out = _output(spark, "fanout_write")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    patients = t["patients"]
    window = sync.recent_rows(patients, as_of, _lookback(spark))
    outcomes = write_all(
        window, targets.paths("patients"), f"{new_run_dir(spark, 'fanout_write')}/patients",
        partition={"sync_window": sync.window_key(as_of)},
    )
    if failed := [f"{x.target}: {x.error}" for x in outcomes if not x.ok]:
        raise RuntimeError("not every target was written; " + "; ".join(failed))
    parts = [
        targets.read(name, "patients", patients.schema).select(F.lit(name).alias("target"), *patients.columns)
        for name in targets.names
    ]
    return parts[0].unionByName(parts[1])


def catalog_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily copy of every listed table's trailing window to both targets, with outcomes."""
    t = _tables(spark, source_dir)
    out = _output(spark, "catalog_sync")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    return sync.catalog_sync(
        spark, t["sync_catalog"], _sources(t), targets, new_run_dir(spark, "catalog_sync"), _as_of(spark), _lookback(spark),
        log=RunLog(spark, f"{out}/logs"),
    )


def sync_target_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give both copy targets under ``medtally.output`` every source row exactly as often."""
    t, out = _tables(spark, source_dir), _output(spark, "catalog_sync")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    staging = new_run_dir(spark, "sync_target_repair")
    return repair.repair_targets(spark, t["sync_catalog"], _sources(t), targets, staging, RunLog(spark, f"{out}/logs"))


def _schemas(t: SourceTables, names) -> dict:
    return {n: t[n].schema for n in names}


def catalog_sync_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy a time range in consecutive windows, each boundary row once; rows held per target."""
    t = _tables(spark, source_dir)
    out = _output(spark, "catalog_sync_backfill")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    end = as_datetime(param(spark, "sync_end", _as_of(spark)))
    copied = sync.catalog_sync_backfill(
        spark, t["sync_catalog"], _sources(t), targets, new_run_dir(spark, "catalog_sync_backfill"),
        param(spark, "sync_start", end - timedelta(days=1)), end, as_interval(param(spark, "sync_window")),
    )
    return sync.delivered_counts(targets, copied, _schemas(t, copied))


def catalog_sync_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy from each table's high-water mark at every run time; rows held per target."""
    t = _tables(spark, source_dir)
    out = _output(spark, "catalog_sync_incremental")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    marks = sync.HighWaterMarks(spark, f"{out}/high_water_marks")
    log = RunLog(spark, f"{out}/logs")
    sources = _sources(t)
    plan = sync.catalog_plan(t["sync_catalog"], {n: len(df.columns) for n, df in sources.items()})
    for run_ts in str(param(spark, "run_times", _as_of(spark))).split(","):
        sync.catalog_sync_incremental(
            spark, t["sync_catalog"], sources, targets, marks, new_run_dir(spark, "catalog_sync_incremental"), run_ts, log=log, plan=plan
        )
    names = [e.table_name for e in plan if e.status is None]
    return sync.delivered_counts(targets, names, _schemas(t, names))


# Streaming jobs ---------------------------------------------------------------


def outpatient_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly outpatient counts kept current as visit files arrive."""
    out = _output(spark, "outpatient_counts_stream")
    return stream_counts.run_outpatient_counts(spark, _tables(spark, source_dir), out, _files_per_trigger(spark))


def lab_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lab counts kept current as requisition files arrive."""
    out = _output(spark, "lab_counts_stream")
    return stream_counts.run_lab_counts(spark, _tables(spark, source_dir), out, _files_per_trigger(spark))


def admissions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct admissions per month kept current, repeats ignored."""
    out = _output(spark, "admissions_stream")
    return stream_counts.run_admissions(spark, _tables(spark, source_dir), out, _files_per_trigger(spark))


def discharge_summary_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharges matched to final summaries as both arrive, counted per month."""
    out = _output(spark, "discharge_summary_stream")
    return stream_counts.run_discharge_summaries(spark, _tables(spark, source_dir), out, _files_per_trigger(spark))


def catalog_sync_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every new row of each listed table delivered to both targets once."""
    out = _output(spark, "catalog_sync_stream")
    return stream_sync.run_catalog_sync_stream(
        spark, _tables(spark, source_dir), out, max_files_per_trigger=_files_per_trigger(spark)
    )
