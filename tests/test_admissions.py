"""Lab tests by admission, publishable counts and distinct patients of any period."""

import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from conftest import TABLES, assert_same_rows
from helpers import d
from medtally.plans import admissions, periods


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(spark, request):
    con, folder = duckdb.connect(), os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLES}, con


def test_lab_tests_belong_to_the_open_admission(given):
    t, con = given
    assert assert_same_rows(admissions.lab_requests_by_stay(t["stays"], t["requisitions"]), con, admissions.LAB_REQUESTS_BY_STAY_SQL) > 100


def test_published_groups_hide_small_ones(given):
    t, con = given
    published, withheld = admissions.admissions_for_publication(t["stays"], t["patients"], tempfile.mkdtemp(prefix="medtally-test-"), k=6)
    left = con.sql("""
        SELECT a.facility_code, year(s), month(s), nullif(upper(trim(gender, ' ')), ''), year(birth_date) // 10 * 10, a.patient_id, a.admission_no
        FROM (SELECT facility_code, admission_no, patient_id, min(admit_ts) AS s FROM stays
              WHERE is_valid = 1 AND admission_no IS NOT NULL GROUP BY ALL) a LEFT JOIN patients USING (patient_id)
    """).fetchall()
    expected = Counter()
    for level, places in enumerate([(0, 1, 2, 3, 4), (0, 1, 3, 4), (0, 1, 3), (0, 1), (1,)], 1):
        groups = defaultdict(list)
        for row in left:
            groups[tuple(row[i] if i in places else None for i in range(5))].append(row)
        left = []
        for key, members in groups.items():
            people = len({row[5] for row in members})
            if people >= 6:
                expected[level, *key, len(members), people] += 1
            else:
                left += members
    assert Counter(map(tuple, published.collect())) == expected and expected
    assert withheld == len(left)


def test_periods_are_answered_from_stored_days(spark, given):
    t, con = given
    path = tempfile.mkdtemp(prefix="medtally-test-") + "/patients"
    sketches = periods.daily_patients(t["visits"], t["visits_archive"])
    for _ in range(2):
        stored = periods.store_daily_patients(sketches, path)
    wanted = periods.month_periods(stored)
    odd = [(d("2023-05-17"), d("2023-08-02")), (d("2024-02-10"), d("2024-02-12")), (d("2024-02-01"), d("2024-01-01")), (d("1990-01-01"), d("1990-01-02"))]
    found = periods.distinct_patients(stored, wanted.union(spark.createDataFrame(odd, wanted.schema))).collect()
    con.register("wanted", wanted.union(spark.createDataFrame(odd, wanted.schema)).toPandas())
    exact = con.sql("""
        SELECT facility_code, CAST(first_day AS DATE) AS a, CAST(last_day AS DATE) AS b, count(DISTINCT patient_id)
        FROM (SELECT * FROM visits UNION ALL SELECT * EXCLUDE archived_ts FROM visits_archive)
        JOIN wanted ON CAST(entry_ts AS DATE) BETWEEN CAST(first_day AS DATE) AND CAST(last_day AS DATE)
        WHERE is_valid = 1 AND visit_type <> 3 GROUP BY ALL
    """).fetchall()
    exact = {row[:3]: row[3] for row in exact}
    errors = {(r.facility_code, r.first_day, r.last_day): abs(r.patients_estimate / exact[r.facility_code, r.first_day, r.last_day] - 1) for r in found}
    assert errors.keys() == exact.keys() and len(errors) == len(found)
    assert max(errors.values()) < 0.15 and sorted(errors.values())[int(0.95 * len(errors))] < 0.05
