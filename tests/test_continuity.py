"""Bed occupancy, readmissions and entry gaps against plain SQL and hand-worked rows."""

from datetime import date

import pytest

from conftest import TABLES, assert_same_rows, data_dir
from medtally.plans import continuity


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(spark, request):
    import duckdb

    con, folder = duckdb.connect(), data_dir(request.param)
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLES}, con


def test_reports_match_check_sql(given):
    t, con = given
    assert assert_same_rows(continuity.bed_occupancy_daily(t["stays"]), con, continuity.BED_OCCUPANCY_DAILY_SQL) > 100
    assert assert_same_rows(continuity.readmissions_monthly(t["stays"]), con, continuity.READMISSIONS_MONTHLY_SQL) > 10
    gaps = continuity.entry_gaps(t["visits"], t["visits_archive"], t["stays"], t["requisitions"])
    assert assert_same_rows(gaps, con, continuity.ENTRY_GAPS_SQL) > 10
    outliers = continuity.entry_count_outliers(t["visits"], t["visits_archive"], t["stays"], t["requisitions"])
    assert assert_same_rows(outliers, con, continuity.ENTRY_COUNT_OUTLIERS_SQL) > 10


def test_overlapping_departments_count_once(spark):
    rows = [(1, 7, 10, "2024-01-01 09:00:00", "2024-01-03 09:00:00"), (1, 7, 10, "2024-01-02 09:00:00", None), (1, 7, 11, "2024-01-02 01:00:00", "2024-01-02 23:00:00")]
    stays = spark.createDataFrame(rows, "facility_code int, ward_code int, patient_id long, a string, d string").selectExpr(
        "facility_code", "ward_code", "patient_id", "cast(a as timestamp_ntz) admit_ts", "cast(d as timestamp_ntz) discharge_ts", "1 is_valid"
    )
    found = continuity.bed_occupancy_daily(stays, "2024-01-02", "2024-01-04").collect()
    assert {(r.day, r.patients) for r in found} == {(date(2024, 1, d), 1) for d in (2, 3, 4)}
    assert continuity.bed_occupancy_daily(stays.limit(0)).count() == 0
