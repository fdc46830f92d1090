"""Statistics table jobs: updates, reruns, partition isolation and backfill law."""

import tempfile
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from conftest import assert_same_rows
from helpers import bag, d, rows
from medtally.functions.sqltext import render_sql
from medtally.plans import snapshot

AS_OF = datetime(2024, 3, 15)
PARAMS = {"as_of": AS_OF, "facility": None, "include_last_day": False}


def stat(code, month, year, day, adm=None):
    return {"facility_code": code, "facility_name": f"F{code}", "new_visits": 1, "returning_visits": 1,
            "total_visits": 2, "rx_visits": 1, "month": month, "year": year, "admissions": adm, "snapshot_date": d(day)}


def test_snapshot_matches_check_sql(spark, tables, duck):
    assert_same_rows(snapshot.facility_snapshot(tables, AS_OF), duck, render_sql(snapshot.FACILITY_SNAPSHOT_SQL, **PARAMS))


def test_backfill_equals_single_days(spark, tables):
    start, end = date(2024, 2, 27), date(2024, 3, 2)
    backfill = snapshot.facility_snapshot_backfill(spark, tables, start, end)
    singles = None
    day = start
    while day <= end:
        one = snapshot.facility_snapshot(tables, datetime(day.year, day.month, day.day))
        singles = one if singles is None else singles.unionByName(one)
        day += timedelta(days=1)
    assert bag(backfill) == bag(singles)


def test_lost_reports_need_a_failure_and_no_success(spark, tables):
    schema = tables["task_runs"].schema
    run = lambda task, state, when, code=7: {"dag_id": "lab_monthly", "task_id": task, "state": state, "run_ts": when, "facility_code": code}
    late, early = datetime(2024, 5, 1, 18, 30), datetime(2024, 5, 1, 18, 29)
    table = rows(spark, schema, [
        run("a", "failed", late), run("a", "success", early), run("b", "success", late), run("a", "failed", early, 8),
        run("a", "success", early, 8), run("a", "skipped", late, 9), run("a", "failed", late, None),
    ])
    assert bag(snapshot.lost_reports(table)) == {(7, date(2024, 5, 2)): 1}
