import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from medtally.session import local_session
from medtally.sources.tables import SourceTables

TABLES = [
    "facilities",
    "visits",
    "visits_archive",
    "stays",
    "profiles",
    "requisitions",
    "patients",
    "sync_catalog",
    "task_runs",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("medtally-tests", cores="4", shuffle_partitions=8)
    # Jobs run at a time that the tables cover, and look back far enough to find rows.
    session.conf.set("medtally.as_of", "2024-03-15 00:00:00")
    session.conf.set("medtally.lookback", "1 day")
    return session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tables(spark, sf_dir):
    return SourceTables(spark, sf_dir)


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of_df(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got, want = rows_of_df(df, columns), rows_of_sql(con, sql, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    return sum(want.values())
