"""Data-quality checks and run-log jobs against their check SQL, plus the join policy."""

from pyspark.sql import functions as F

from conftest import assert_same_rows
from helpers import bag
from medtally.operators import relational
from medtally.plans import audit, quality

SOURCE_NAMES = ["visits", "visits_archive", "stays", "profiles", "requisitions", "patients", "task_runs"]


def test_quality_checks_match_check_sql(tables, duck):
    v, a = tables["visits"], tables["visits_archive"]
    assert_same_rows(quality.visits_live_archive_overlap(v, a), duck, quality.VISITS_LIVE_ARCHIVE_OVERLAP_SQL)
    assert_same_rows(quality.visits_repeated_rows(v, a), duck, quality.VISITS_REPEATED_ROWS_SQL)
    assert_same_rows(
        quality.unknown_facility_rows(tables["facilities"], {n: tables[n] for n in SOURCE_NAMES}),
        duck,
        quality.UNKNOWN_FACILITY_ROWS_SQL,
    )
    assert_same_rows(quality.stays_multi_department(tables["stays"]), duck, quality.STAYS_MULTI_DEPARTMENT_SQL)
    assert_same_rows(quality.stay_time_anomalies(tables["stays"]), duck, quality.STAY_TIME_ANOMALIES_SQL)
    assert_same_rows(quality.lab_time_anomalies(tables["requisitions"]), duck, quality.LAB_TIME_ANOMALIES_SQL)
    assert_same_rows(quality.late_entries(tables["stays"], tables["requisitions"]), duck, quality.LATE_ENTRIES_SQL)
    assert_same_rows(relational.union_live_archive(v, a), duck, quality.UNION_LIVE_ARCHIVE_SQL)


def test_run_logs_match_check_sql(tables, duck):
    runs = tables["task_runs"]
    assert_same_rows(audit.run_success_log(runs), duck, audit.RUN_SUCCESS_LOG_SQL)
    assert_same_rows(audit.run_failure_log(runs), duck, audit.RUN_FAILURE_LOG_SQL)
    assert_same_rows(audit.failed_task_summary(runs), duck, audit.FAILED_TASK_SUMMARY_SQL)
    assert_same_rows(audit.run_outcome_daily(runs), duck, audit.RUN_OUTCOME_DAILY_SQL)


def test_union_keeps_every_row(tables):
    v, a = tables["visits"], tables["visits_archive"]
    assert relational.union_live_archive(v, a).count() == v.count() + a.count()


def test_overlap_and_repeats_by_brute_force(spark, tables):
    from collections import Counter

    from helpers import rows

    def visit(pid, remarks):
        return {"patient_id": pid, "episode_code": 1, "visit_no": 1, "facility_code": 1, "dept_code": 1,
                "is_valid": 1, "remarks": remarks}

    # Remarks differ only by case, outer space or null, which must all stay distinct.
    live_rows = [visit(1, "a"), visit(1, "a"), visit(2, None), visit(3, "A")]
    archive_rows = [visit(1, "a"), visit(2, None), visit(3, "a "), visit(4, "x")]
    live = rows(spark, tables["visits"].schema, live_rows)
    archive = rows(spark, tables["visits_archive"].schema, archive_rows)
    def key(r):
        return tuple(r.get(c) for c in quality.VISIT_COLUMNS)

    lc, ac = Counter(map(key, live_rows)), Counter(map(key, archive_rows))
    want = Counter({k + (lc[k], ac[k]): 1 for k in lc if k in ac})
    assert bag(quality.visits_live_archive_overlap(live, archive)) == want
    repeats = Counter({("visits",) + k + (n,): 1 for k, n in lc.items() if n > 1})
    assert bag(quality.visits_repeated_rows(live, archive)) == repeats


def test_null_keys_are_kept_by_anti_join(spark):
    left = spark.createDataFrame([(1, 1), (None, 2), (3, 3)], "k int, v int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    assert bag(relational.anti_join(left, right, ["k"])) == bag([(None, 2), (3, 3)])
