"""Forecasts: hand-worked cases and the definition in SQL."""

import os

import duckdb
import pytest

from conftest import TABLES, assert_same_rows
from helpers import d, ts
from medtally.plans import forecast
from medtally.sources.tables import SourceTables

STAYS = "facility_code int, ward_code int, patient_id bigint, admit_ts timestamp_ntz, discharge_ts timestamp_ntz, entry_ts timestamp_ntz, is_valid int"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(spark, request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return SourceTables(spark, root), con


def test_forecasts_equal_their_definitions(both):
    tables, con = both
    assert assert_same_rows(forecast.bed_occupancy_forecast(tables["stays"]), con, forecast.BED_OCCUPANCY_FORECAST_SQL)
    assert assert_same_rows(forecast.late_entry_projection(tables["stays"], tables["requisitions"]), con, forecast.LATE_ENTRY_PROJECTION_SQL)


def test_patients_remain_as_long_as_earlier_ones(spark):
    stay = lambda patient, came, left: (1, 2, patient, ts(f"2024-01-{came} 10:00:00"), left and ts(f"2024-01-{left} 09:00:00"), None, 1)
    # One earlier patient left after a night, the other after two; a third is in bed since the day before.
    rows = [stay(1, "01", "02"), stay(2, "01", "03"), stay(3, "09", None), stay(4, "05", "05")]
    found = forecast.bed_occupancy_forecast(spark.createDataFrame(rows, STAYS), "2024-01-10", 2).orderBy("forecast_day").collect()
    # r(0) = 2/3 (patient 3 stayed, patient 1 left), r(1) = 0; three arrivals in ten days.
    assert [(r.forecast_day, r.remaining, round(r.arriving, 9)) for r in found] == [(d("2024-01-11"), 0, 0.3), (d("2024-01-12"), 0, 0.5)]
    assert forecast.bed_occupancy_forecast(spark.createDataFrame([], STAYS)).count() == 0


def test_late_rows_are_expected_again(spark):
    row = lambda event, entered: (7, ts(f"2024-01-{event} 12:00:00"), ts(f"2024-01-{entered} 01:00:00"))
    rows = [row("01", "01"), row("01", "02"), row("02", "01"), row("05", "05"), row("05", "06")]
    stays = spark.createDataFrame(rows, "facility_code int, admit_ts timestamp_ntz, entry_ts timestamp_ntz")
    found = forecast.late_entry_projection(stays, stays.withColumnRenamed("admit_ts", "requested_ts").limit(0)).collect()
    # By the 5th, two rows of events a day old or more came at once and one a day later: the row of the 5th stands for 1.5.
    assert [tuple(r) for r in found] == [("stays", 7, 2024, 1, 4, 4.5)]
