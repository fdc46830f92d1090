"""Report jobs: hand-derived cases, check SQL at sf0.01 and on odd rows, and laws."""

import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import TABLES, assert_same_rows
from helpers import bag, rows, ts
from medtally.functions.sqltext import render_sql
from medtally.functions.values import rounded_percent
from medtally.plans import inpatient, lab, outpatient
from medtally.sources.tables import SourceTables

AS_OF = datetime(2024, 3, 15)
PARAMS = {"as_of": AS_OF, "facility": None, "include_last_day": False}


@pytest.fixture(scope="module")
def schemas(tables):
    return {n: tables[n].schema for n in TABLES}


@pytest.fixture(scope="module")
def north(spark, schemas):
    return rows(spark, schemas["facilities"], [{"facility_code": 1, "facility_name": "North", "is_valid": 1}])


def visit(entry, valid=1, vtype=1, reg=1, conf=2):
    return {
        "patient_id": 1, "episode_code": 1, "visit_no": 1, "facility_code": 1, "dept_code": 5,
        "entry_ts": ts(entry), "is_valid": valid, "visit_type": vtype, "reg_flag": reg, "is_confirmed": conf,
    }


@pytest.fixture(scope="module")
def visit_case(spark, schemas):
    # Invented visits around the February 2024 report window.
    live = rows(
        spark,
        schemas["visits"],
        [
            visit("2024-02-01 00:00:00", reg=1, conf=2),
            visit("2024-02-10 09:00:00", reg=2, conf=1),
            visit("2024-02-28 23:59:59", vtype=2, reg=2, conf=2),
            visit("2024-02-29 08:00:00", reg=1, conf=2),
            visit("2024-01-31 23:59:59", reg=1, conf=2),
            visit("2024-02-10 09:00:00", valid=0),
            visit("2024-02-10 09:00:00", vtype=3),
            visit("2024-02-10 09:00:00", vtype=None),
            visit("2024-02-10 09:00:00", reg=None),
        ],
    )
    archive = rows(
        spark,
        schemas["visits_archive"],
        [visit("2024-02-10 09:00:00", reg=2, conf=1), visit("2024-02-12 09:00:00", reg=1, conf=None)],
    )
    return live, archive


def test_outpatient_hand_case(visit_case, north):
    live, archive = visit_case
    got = outpatient.outpatient_monthly(live, archive, north, AS_OF).collect()
    assert [(r.new_visits, r.returning_visits, r.total_visits, r.rx_visits, r.month, r.year) for r in got] == [
        (2, 3, 5, 2, 2, 2024)
    ]
    full = outpatient.outpatient_monthly(live, archive, north, AS_OF, include_last_day=True).collect()
    assert [(r.new_visits, r.returning_visits, r.total_visits, r.rx_visits) for r in full] == [(3, 3, 6, 3)]


def test_outpatient_unknown_facility_drops(visit_case, spark, schemas):
    live, archive = visit_case
    other = rows(spark, schemas["facilities"], [{"facility_code": 2, "facility_name": "South", "is_valid": 1}])
    assert outpatient.outpatient_monthly(live, archive, other, AS_OF).count() == 0


def test_moving_rows_to_archive_changes_nothing(visit_case, north):
    live, archive = visit_case
    moved_live = live.where(F.col("reg_flag") != 2)
    moved_archive = archive.unionByName(live.where(F.col("reg_flag") == 2).withColumn("archived_ts", F.lit(None).cast("timestamp_ntz")))
    a = outpatient.outpatient_monthly(live, archive, north, AS_OF).collect()
    b = outpatient.outpatient_monthly(moved_live, moved_archive, north, AS_OF).collect()
    assert a == b


def test_lab_hand_case(spark, schemas, north):
    def req(no, requested, collected=None, validated=None):
        return {
            "requisition_no": no, "facility_code": 1, "patient_id": 1, "test_code": 7, "requested_ts": ts(requested),
            "collected_ts": ts(collected) if collected else None, "validated_ts": ts(validated) if validated else None,
            "entry_ts": ts(requested), "is_valid": 1,
        }

    reqs = rows(
        spark,
        schemas["requisitions"],
        [
            req(1, "2024-02-01 00:00:00", "2024-02-01 00:00:00", "2024-02-02 00:00:00"),
            req(2, "2024-02-29 23:59:59", "2024-03-01 00:00:00"),
            req(3, "2024-02-10 09:00:00"),
            req(None, "2024-02-11 09:00:00", "2024-02-12 00:00:00"),
            req(5, "2024-03-01 00:00:00", "2024-03-01 00:00:00", "2024-03-02 00:00:00"),
        ],
    )
    got = lab.lab_monthly(reqs, north, AS_OF).collect()
    assert [(r.requests, r.samples, r.results) for r in got] == [(3, 3, 1)]


@pytest.fixture(scope="module")
def stay_case(spark, schemas):
    def stay(dept, adm, patient, entry, admit, discharge):
        return {
            "admission_no": adm, "patient_id": patient, "facility_code": 1, "dept_code": dept, "ward_code": 1,
            "admit_ts": ts(admit), "discharge_ts": ts(discharge) if discharge else None, "entry_ts": ts(entry),
            "is_valid": 1,
        }

    # Invented stays and documents: a repeat, a second department, an open stay,
    # a discharge next month, an admission the month before and a last-day entry.
    stays = rows(
        spark,
        schemas["stays"],
        [
            stay(10, 100, 1, "2024-02-02 00:00:00", "2024-02-02 00:00:00", "2024-02-05 00:00:00"),
            stay(10, 100, 1, "2024-02-02 00:00:00", "2024-02-02 00:00:00", "2024-02-05 00:00:00"),
            stay(20, 100, 1, "2024-02-02 00:00:00", "2024-02-02 00:00:00", "2024-02-05 00:00:00"),
            stay(10, 101, 2, "2024-02-10 00:00:00", "2024-02-10 00:00:00", None),
            stay(10, 102, 3, "2024-02-20 00:00:00", "2024-02-20 00:00:00", "2024-03-02 00:00:00"),
            stay(10, 103, 4, "2024-02-01 00:00:00", "2024-01-31 00:00:00", "2024-02-03 00:00:00"),
            stay(10, 104, 5, "2024-02-29 00:00:00", "2024-02-29 00:00:00", "2024-02-29 00:00:00"),
        ],
    )

    def prof(pid, adm, patient, status):
        return {
            "profile_id": pid, "facility_code": 1, "patient_id": patient, "admission_no": adm, "profile_type": 16,
            "profile_status": status, "entry_ts": ts("2024-02-06 00:00:00"), "is_valid": 1,
        }

    profiles = rows(
        spark,
        schemas["profiles"],
        [prof(1, 100, 1, 2), prof(2, 100, 1, 2), prof(3, 102, 3, 2), prof(4, 103, 9, 2), prof(5, 103, 4, 1)],
    )
    return stays, profiles


def test_inpatient_hand_case(stay_case, north):
    stays, profiles = stay_case
    adm = {(r.year, r.month): r.admissions for r in inpatient.admissions_monthly(stays, AS_OF).collect()}
    dis = {(r.year, r.month): r.discharges for r in inpatient.discharges_monthly(stays, AS_OF).collect()}
    summ = {(r.year, r.month): r.summaries for r in inpatient.discharge_summaries_monthly(stays, profiles, AS_OF).collect()}
    assert adm == {(2024, 1): 1, (2024, 2): 4}
    assert dis == {(2024, 2): 4, (2024, 3): 1}
    assert summ == {(2024, 2): 2, (2024, 3): 1}
    report = inpatient.inpatient_monthly(stays, profiles, north, AS_OF).collect()
    assert [tuple(r) for r in report] == [(2, 2024, 1, "North", 4, 4, 2, 50)]


def test_inpatient_unknown_facility_keeps_row_with_null_name(stay_case, spark, schemas):
    stays, profiles = stay_case
    empty = rows(spark, schemas["facilities"], [])
    report = inpatient.inpatient_monthly(stays, profiles, empty, AS_OF).collect()
    assert len(report) == 1 and report[0].facility_name is None


@pytest.mark.parametrize(
    "num,den,want", [(1, 3, 33), (2, 3, 67), (1, 8, 13), (29, 200, 15), (57, 100, 57), (0, 5, 0), (5, 5, 100), (3, 0, None)]
)
def test_rounded_percent(spark, num, den, want):
    got = spark.range(1).select(rounded_percent(F.lit(num), F.lit(den)).alias("p")).collect()[0].p
    assert got == want


def _check_cases(t):
    v, a, f, s, p, r = t["visits"], t["visits_archive"], t["facilities"], t["stays"], t["profiles"], t["requisitions"]
    return [
        (outpatient.outpatient_monthly(v, a, f, AS_OF), outpatient.OUTPATIENT_MONTHLY_SQL, PARAMS),
        (outpatient.outpatient_monthly(v, a, f, AS_OF, include_last_day=True), outpatient.OUTPATIENT_MONTHLY_SQL, {**PARAMS, "include_last_day": True}),
        (outpatient.outpatient_monthly(v, a, f, AS_OF, facility=41207), outpatient.OUTPATIENT_MONTHLY_SQL, {**PARAMS, "facility": 41207}),
        (outpatient.outpatient_monthly(v, a, f, AS_OF, by=["dept_code"]), outpatient.OUTPATIENT_MONTHLY_BY_DEPARTMENT_SQL, PARAMS),
        (outpatient.outpatient_monthly_history(v, a, f), outpatient.OUTPATIENT_MONTHLY_HISTORY_SQL, {}),
        (outpatient.outpatient_daily_counts(v, a), outpatient.OUTPATIENT_DAILY_COUNTS_SQL, {}),
        (outpatient.distinct_patients_monthly(v, a), outpatient.DISTINCT_PATIENTS_MONTHLY_SQL, {}),
        (lab.lab_monthly(r, f, AS_OF), lab.LAB_MONTHLY_SQL, PARAMS),
        (lab.lab_monthly(r, f, AS_OF, by=["test_code"]), lab.LAB_MONTHLY_BY_TEST_SQL, PARAMS),
        (lab.lab_monthly_history(r, f), lab.LAB_MONTHLY_HISTORY_SQL, {}),
        (lab.lab_daily_counts(r), lab.LAB_DAILY_COUNTS_SQL, {}),
        (lab.lab_distinct_requisitions_monthly(r, AS_OF), lab.LAB_DISTINCT_REQUISITIONS_MONTHLY_SQL, PARAMS),
        (inpatient.admissions_monthly(s, AS_OF), inpatient.ADMISSIONS_MONTHLY_SQL, PARAMS),
        (inpatient.discharges_monthly(s, AS_OF), inpatient.DISCHARGES_MONTHLY_SQL, PARAMS),
        (inpatient.discharge_summaries_monthly(s, p, AS_OF), inpatient.DISCHARGE_SUMMARIES_MONTHLY_SQL, PARAMS),
        (inpatient.inpatient_monthly(s, p, f, AS_OF), inpatient.INPATIENT_MONTHLY_SQL, PARAMS),
        (inpatient.inpatient_monthly(s, p, f, AS_OF, include_last_day=True), inpatient.INPATIENT_MONTHLY_SQL, {**PARAMS, "include_last_day": True}),
        (inpatient.inpatient_monthly_history(s, p, f), inpatient.INPATIENT_MONTHLY_HISTORY_SQL, {}),
        (inpatient.discharges_without_summary(s, p, AS_OF), inpatient.DISCHARGES_WITHOUT_SUMMARY_SQL, PARAMS),
        (inpatient.summary_compliance_by_department(s, p), inpatient.SUMMARY_COMPLIANCE_BY_DEPARTMENT_SQL, {}),
        (inpatient.length_of_stay_monthly(s), inpatient.LENGTH_OF_STAY_MONTHLY_SQL, {}),
        (lab.lab_turnaround_monthly(r), lab.LAB_TURNAROUND_MONTHLY_SQL, {}),
    ]


def test_reports_match_check_sql(tables, duck):
    for df, sql, params in _check_cases(tables):
        assert_same_rows(df, duck, render_sql(sql, **params) if params else sql)


def test_reports_on_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = SourceTables(spark, odd)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    for df, sql, params in _check_cases(t):
        assert_same_rows(df, con, render_sql(sql, **params) if params else sql)


def test_history_equals_monthly_runs(tables):
    v, a, f = tables["visits"], tables["visits_archive"], tables["facilities"]
    history = outpatient.outpatient_monthly_history(v, a, f).cache()
    for as_of in (datetime(2023, 3, 1), datetime(2024, 1, 20), datetime(2024, 7, 2)):
        monthly = outpatient.outpatient_monthly(v, a, f, as_of)
        m = monthly.first()
        if m is None:
            continue
        month = history.where((F.col("year") == m.year) & (F.col("month") == m.month)).select(*monthly.columns[:-2])
        assert bag(month) == bag(monthly.select(*monthly.columns[:-2]))


def test_lab_history_equals_monthly_runs(tables):
    r, f = tables["requisitions"], tables["facilities"]
    history = lab.lab_monthly_history(r, f)
    for as_of, (y, m) in ((datetime(2024, 3, 15), (2024, 2)), (datetime(2023, 1, 9), (2022, 12))):
        monthly = lab.lab_monthly(r, f, as_of)
        month = history.where((F.col("year") == y) & (F.col("month") == m)).drop("year", "month")
        assert bag(month) == bag(monthly)


def test_department_rows_sum_to_facility_rows(tables):
    v, a, f = tables["visits"], tables["visits_archive"], tables["facilities"]
    by_dept = outpatient.outpatient_monthly(v, a, f, AS_OF, by=["dept_code"])
    summed = by_dept.groupBy("facility_code").agg(*[F.sum(c).alias(c) for c in outpatient.VISIT_MEASURES])
    monthly = outpatient.outpatient_monthly(v, a, f, AS_OF).select("facility_code", *outpatient.VISIT_MEASURES)
    assert bag(summed) == bag(monthly)
    assert monthly.where(F.col("rx_visits") > F.col("total_visits")).count() == 0


def test_summaries_never_exceed_discharges(tables):
    s, p = tables["stays"], tables["profiles"]
    summ = inpatient.discharge_summaries_monthly(s, p, AS_OF)
    dis = inpatient.discharges_monthly(s, AS_OF)
    joined = summ.join(dis, ["facility_code", "year", "month"], "left")
    assert joined.where(F.col("discharges").isNull() | (F.col("summaries") > F.col("discharges"))).count() == 0


def test_approx_distinct_patients_accuracy(tables):
    v, a = tables["visits"], tables["visits_archive"]
    exact = outpatient.distinct_patients_monthly(v, a)
    approx = outpatient.distinct_patients_monthly_approx(v, a)
    joined = exact.join(approx, ["facility_code", "year", "month"], "full").collect()
    assert all(r.patients is not None and r.patients_estimate is not None for r in joined)
    errors = [abs(r.patients_estimate - r.patients) / r.patients for r in joined]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_turnaround_percentiles_are_close_in_rank(tables):
    import bisect
    import math
    from collections import defaultdict

    reqs = tables["requisitions"]
    approx = {(r.facility_code, r.test_code): r for r in lab.lab_turnaround_percentiles(reqs).collect()}
    values = defaultdict(list)
    hours = F.expr("timestampdiff(MICROSECOND, requested_ts, validated_ts)") / F.lit(3_600_000_000)
    kept = reqs.where(F.col("validated_ts").isNotNull() & (F.col("validated_ts") >= F.col("requested_ts")))
    for r in kept.select("facility_code", "test_code", hours.alias("h")).collect():
        values[(r.facility_code, r.test_code)].append(r.h)
    assert set(approx) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        got = approx[key]
        assert got.results == n
        for q, v in ((0.5, got.median_hours), (0.9, got.p90_hours)):
            target = max(math.ceil(q * n), 1)
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= hi, "the estimate is one of the group's values"
            assert lo - 1 - n / 10_000 <= target <= hi + 1 + n / 10_000
