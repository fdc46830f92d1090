"""Write jobs and streams on the small tables with nulls, repeated rows and repeated keys."""

import os
import tempfile
from datetime import datetime, timedelta

import duckdb
import pytest

from conftest import TABLES, assert_same_rows
from medtally import config
from medtally.functions.sqltext import render_sql
from medtally.plans import sync
from medtally.sources.tables import SourceTables
from medtally.streaming import counts

AS_OF = datetime(2024, 3, 15)
PARAMS = {"as_of": AS_OF, "facility": None, "include_last_day": False}


@pytest.fixture(scope="module")
def odd(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return SourceTables(spark, root), con


def test_copy_job_on_odd_tables(spark, odd):
    t, con = odd
    out = tempfile.mkdtemp(prefix="medtally-odd-")
    sources = {n: t[n] for n in config.SOURCE_TABLES}
    window = {"as_of": AS_OF, "lookback": timedelta(days=2)}
    outcome = sync.catalog_sync(spark, t["sync_catalog"], sources, sync.SyncTargets(spark, f"{out}/t"), f"{out}/s", **window)
    assert_same_rows(outcome, con, render_sql(sync.CATALOG_SYNC_SQL, **window))


def test_streams_on_odd_tables(spark, odd):
    t, con = odd
    out = tempfile.mkdtemp(prefix="medtally-odd-")
    assert_same_rows(counts.run_admissions(spark, t, f"{out}/adm"), con, counts.ADMISSIONS_STREAM_SQL)
    assert_same_rows(counts.run_discharge_summaries(spark, t, f"{out}/dis"), con, counts.DISCHARGE_SUMMARY_STREAM_SQL)


def test_percentiles_on_odd_tables(odd):
    from medtally.plans import lab

    t, con = odd
    got = {(r.facility_code, r.test_code): r.results for r in lab.lab_turnaround_percentiles(t["requisitions"]).collect()}
    want = dict(
        ((f, tc), n)
        for f, tc, n in con.sql(
            "SELECT facility_code, test_code, count(*) FROM requisitions "
            "WHERE validated_ts IS NOT NULL AND requested_ts IS NOT NULL AND validated_ts >= requested_ts GROUP BY ALL"
        ).fetchall()
    )
    assert got == want
