"""Catalog copy: statuses, exact values, retries, failing targets, windows and marks."""

import os
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from conftest import assert_same_rows
from helpers import bag, ts
from medtally import config
from medtally.functions.sqltext import render_sql
from medtally.plans import sync
from medtally.sources.staging import csv_stage_read, csv_stage_write

ITEMS_SCHEMA = "id bigint, label string, amount decimal(20,2), entry_ts timestamp_ntz"
CATALOG_SCHEMA = "table_name string, column_names array<string>, scope_code int"
AS_OF = datetime(2024, 3, 15)


@pytest.fixture()
def items(spark):
    # Invented rows; the third label holds a comma, a quote, a newline and outer spaces.
    data = [
        (1, "a", Decimal("1.00"), ts("2024-03-14 23:49:59")),
        (2, "", Decimal("2.50"), ts("2024-03-14 23:50:00")),
        (3, '  x, "y"\nz  ', Decimal("9007199254740993.00"), ts("2024-03-15 00:00:00")),
        (4, "d", None, ts("2024-03-15 00:00:01")),
        (5, "e", Decimal("5.00"), None),
    ]
    return spark.createDataFrame(data, ITEMS_SCHEMA)


@pytest.fixture()
def catalog(spark):
    cols = ["id", "label", "amount", "entry_ts"]
    return spark.createDataFrame(
        [("items", cols, 100), ("quiet", cols, 100), ("Bad Name", cols, 100), ("nolist", None, 100),
         ("ghost", cols, 100), ("narrow", ["id"], 100), ("2items", cols, 100)],
        CATALOG_SCHEMA,
    )


def test_backfill_windows_deliver_boundary_rows_once(spark):
    start, end, step = datetime(2024, 3, 1), datetime(2024, 3, 1, 1), timedelta(minutes=10)
    times = [start + i * step for i in range(7)] + [start + timedelta(minutes=5), end, start - timedelta(seconds=1), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id bigint, entry_ts timestamp_ntz")
    tagged = sync.backfill_windows(df, start, end, step).collect()
    assert sorted(r.id for r in tagged) == sorted(i for i, t in enumerate(times) if t is not None and start <= t <= end)
    assert len({r.sync_window for r in tagged}) == 7


def test_backfill_job_counts(spark, items, catalog):
    out = tempfile.mkdtemp(prefix="medtally-test-")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    start, end = datetime(2024, 3, 14, 23, 40), datetime(2024, 3, 15)
    for _ in range(2):
        sync.catalog_sync_backfill(spark, catalog, {"items": items}, targets, f"{out}/staging", start, end)
    assert sorted(r.id for r in targets.read("target_a", "items").collect()) == [1, 2, 3]


def test_incremental_runs_copy_each_row_once(spark, items, catalog):
    out = tempfile.mkdtemp(prefix="medtally-test-")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    marks = sync.HighWaterMarks(spark, f"{out}/marks")
    for run in ("2024-03-14 23:50:00", "2024-03-14 23:55:00", "2024-03-14 23:55:00", "2024-03-15 00:00:01"):
        sync.catalog_sync_incremental(spark, catalog, {"items": items}, targets, marks, f"{out}/staging", run)
    for target in config.SYNC_TARGETS:
        assert sorted(r.id for r in targets.read(target, "items").collect()) == [1, 2, 3, 4]


def test_incremental_retry_after_failed_target(spark, items, catalog):
    out = tempfile.mkdtemp(prefix="medtally-test-")
    blocker = f"{out}/targets/target_a"
    os.makedirs(os.path.dirname(blocker))
    with open(blocker, "w") as fh:
        fh.write("blocks the first run\n")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    marks = sync.HighWaterMarks(spark, f"{out}/marks")
    sync.catalog_sync_incremental(spark, catalog, {"items": items}, targets, marks, f"{out}/staging", "2024-03-14 23:55:00")
    assert marks.get("items") is None
    os.remove(blocker)
    sync.catalog_sync_incremental(spark, catalog, {"items": items}, targets, marks, f"{out}/staging", "2024-03-15 00:00:01")
    for target in config.SYNC_TARGETS:
        assert sorted(r.id for r in targets.read(target, "items").collect()) == [1, 2, 3, 4]


def test_catalog_queries_match_check_sql(spark, tables, duck):
    catalog = tables["sync_catalog"]
    sources = {n: tables[n] for n in config.SOURCE_TABLES}
    counts = {n: len(df.columns) for n, df in sources.items()}
    assert_same_rows(sync.catalog_tables(catalog), duck, sync.CATALOG_TABLES_SQL)
    assert_same_rows(sync.catalog_columns(catalog), duck, render_sql(sync.CATALOG_COLUMNS_SQL, scope=100))
    assert_same_rows(sync.catalog_validation(catalog, counts), duck, sync.CATALOG_VALIDATION_SQL)
    window = {"as_of": datetime(2024, 3, 15), "lookback": timedelta(days=3)}
    assert_same_rows(sync.recent_row_counts(catalog, sources, **window), duck, render_sql(sync.RECENT_ROW_COUNTS_SQL, **window))
    assert_same_rows(sync.sync_coverage_gaps(catalog, sources), duck, sync.SYNC_COVERAGE_GAPS_SQL)
    plan = {e.table_name: e.status for e in sync.catalog_plan(catalog, counts)}
    assert plan["patients"] is None and plan["Stays "] == "bad_name" and plan["lab_results_old"] == "missing_table"


def test_staging_round_trip_keeps_every_value(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    patients = spark.read.parquet(f"{odd}/patients.parquet")
    path = tempfile.mkdtemp(prefix="medtally-test-") + "/staged"
    csv_stage_write(patients, path)
    back = csv_stage_read(spark, path, patients.schema)
    assert back.schema == patients.schema
    assert back.exceptAll(patients).count() == 0 and patients.exceptAll(back).count() == 0
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(patients.columns)


def test_empty_to_null_keeps_spaces(spark):
    from medtally.functions.values import decimal_to_double, empty_to_null

    df = spark.createDataFrame([("", " ", " a ", Decimal("1.25"))], "a string, b string, c string, m decimal(20,2)")
    assert tuple(empty_to_null(df).collect()[0]) == (None, " ", " a ", Decimal("1.25"))
    assert decimal_to_double(df).collect()[0].m == 1.25


def test_copy_jobs_on_the_given_tables_match_check_sql(spark, tables, duck):
    out = tempfile.mkdtemp(prefix="medtally-test-")
    catalog = tables["sync_catalog"]
    sources = {n: tables[n] for n in config.SOURCE_TABLES}
    window = {"as_of": datetime(2024, 3, 15), "lookback": timedelta(days=1)}
    outcome = sync.catalog_sync(spark, catalog, sources, sync.SyncTargets(spark, f"{out}/daily"), f"{out}/s1", **window)
    assert_same_rows(outcome, duck, render_sql(sync.CATALOG_SYNC_SQL, **window))

    targets = sync.SyncTargets(spark, f"{out}/backfill")
    start, end = datetime(2024, 3, 14, 12), datetime(2024, 3, 15)
    copied = sync.catalog_sync_backfill(spark, catalog, sources, targets, f"{out}/s2", start, end, timedelta(minutes=10))
    schemas = {n: sources[n].schema for n in copied}
    assert_same_rows(
        sync.delivered_counts(targets, copied, schemas), duck, render_sql(sync.CATALOG_SYNC_RANGE_SQL, start=start, end=end)
    )

    targets = sync.SyncTargets(spark, f"{out}/incremental")
    marks = sync.HighWaterMarks(spark, f"{out}/marks")
    for run in ("2023-06-01 00:00:00", "2024-01-01 00:00:00", "2024-03-15 00:00:00"):
        sync.catalog_sync_incremental(spark, catalog, sources, targets, marks, f"{out}/s3", run)
    assert_same_rows(
        sync.delivered_counts(targets, copied, schemas),
        duck,
        render_sql(sync.CATALOG_SYNC_RANGE_SQL, start=None, end=datetime(2024, 3, 15)),
    )


def test_fanout_targets_identical_and_repeat_changes_nothing(spark, tables):
    from medtally.sources.sinks import fanout_write

    out = tempfile.mkdtemp(prefix="medtally-test-")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    window = sync.recent_rows(tables["patients"], datetime(2024, 3, 15), timedelta(days=5))
    for attempt in range(2):
        outcomes = fanout_write(window, targets.paths("patients"), f"{out}/staging-{attempt}", partition={"sync_window": "w1"})
        assert all(o.ok for o in outcomes)
    a = targets.read("target_a", "patients").drop("sync_window")
    b = targets.read("target_b", "patients").drop("sync_window")
    assert a.count() == window.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(window).count() == 0


def test_backfill_reruns_leave_every_row_once(spark, items):
    out = tempfile.mkdtemp(prefix="medtally-test-")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    names = ["entered" if c == "entry_ts" else f"t_{c}" for c in items.columns]
    catalog = spark.createDataFrame([("items", names, 100)], "table_name string, column_names array<string>, scope_code int")
    day = datetime(2024, 3, 14)
    ranges = [(0, 24), (0, 24), (12, 24), (6, 12), (23.9, 24), (24, 30)]
    for a, b in ranges:
        start, end = day + timedelta(hours=a), day + timedelta(hours=b)
        sync.catalog_sync_backfill(spark, catalog, {"items": items}, targets, f"{out}/staging", start, end)
    expected = sorted(r.id for r in items.collect() if r.entry_ts and day <= r.entry_ts <= day + timedelta(hours=30))
    for target in config.SYNC_TARGETS:
        assert sorted(r.t_id for r in targets.read(target, "items").collect()) == expected


def test_backfill_follows_the_source_whatever_windows_were_used(spark, items, catalog):
    out = tempfile.mkdtemp(prefix="medtally-test-")
    targets = sync.SyncTargets(spark, f"{out}/targets")
    start, end = ts("2024-03-14 23:00:00"), ts("2024-03-15 00:30:00")
    fill = lambda source, window: sync.catalog_sync_backfill(
        spark, catalog, {"items": source}, targets, f"{out}/staging", start, end, window
    )
    held = lambda: [sorted(r.id for r in targets.read(target, "items").collect()) for target in config.SYNC_TARGETS]
    for window in (timedelta(minutes=10), timedelta(hours=1), timedelta(minutes=7)):
        fill(items, window)
        assert held() == [[1, 2, 3, 4]] * 2
    fill(items.where("id <> 3"), timedelta(minutes=10))
    assert held() == [[1, 2, 4]] * 2
    fill(items.limit(0), timedelta(hours=1))
    assert held() == [[]] * 2


def test_staged_text_may_look_like_the_null_marker(spark):
    df = spark.createDataFrame([("\\N",), ("\\",), ("\\\\N",), (None,), ("",), ("a\\N",)], "v string")
    path = tempfile.mkdtemp(prefix="medtally-test-") + "/csv"
    csv_stage_write(df, path)
    assert bag(csv_stage_read(spark, path, df.schema)) == bag(df)


def test_jobs_rerun_with_an_output_folder_return_the_same_rows(spark, sf_dir):
    from medtally import jobs

    spark.conf.set("medtally.output", tempfile.mkdtemp(prefix="medtally-test-"))
    try:
        for job in (jobs.append_by_catalog, jobs.staging_load_to_target, jobs.run_success_log, jobs.run_failure_log, jobs.facility_snapshot):
            assert bag(job(spark, sf_dir)) == bag(job(spark, sf_dir))
    finally:
        spark.conf.unset("medtally.output")


def test_jobs_run_at_the_current_time_unless_told_otherwise(spark):
    from medtally import jobs

    spark.conf.unset("medtally.as_of")
    try:
        before = jobs.run_clock()
        run_time = jobs._as_of(spark) if "as_of" not in jobs.RUN_PARAMETERS else before
        assert before <= run_time <= before + timedelta(minutes=1)
    finally:
        spark.conf.set("medtally.as_of", "2024-03-15 00:00:00")
