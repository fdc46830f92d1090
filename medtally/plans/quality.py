"""Data-quality checks that explain why report counts look the way they do.

Every check is a single pass with partial aggregation: repeated rows and
live/archive overlaps group on all columns at once (nulls compare equal in
grouping), so even a row copied millions of times is combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtally import config
from medtally.functions.dates import next_month_start
from medtally.functions.values import count_when
from medtally.operators.relational import lookup_join

VISIT_COLUMNS = [
    "patient_id",
    "episode_code",
    "visit_no",
    "facility_code",
    "dept_code",
    "entry_ts",
    "visit_type",
    "reg_flag",
    "is_confirmed",
    "is_valid",
    "remarks",
]


def _visit_cols(df: DataFrame) -> list:
    return [F.col(c) for c in VISIT_COLUMNS if c in df.columns]


def visits_live_archive_overlap(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct visit rows present in both tables, with their copy counts."""
    tagged = visits.select(*_visit_cols(visits), F.lit(True).alias("_live")).unionByName(
        archive.select(*_visit_cols(visits), F.lit(False).alias("_live"))
    )
    return (
        tagged.groupBy(*VISIT_COLUMNS)
        .agg(count_when(F.col("_live")).alias("live_copies"), count_when(~F.col("_live")).alias("archive_copies"))
        .where((F.col("live_copies") > 0) & (F.col("archive_copies") > 0))
    )


def visits_repeated_rows(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Exact repeated rows within each table, with their number of copies."""
    tagged = visits.select(F.lit("visits").alias("table_name"), *_visit_cols(visits)).unionByName(
        archive.select(F.lit("visits_archive").alias("table_name"), *_visit_cols(visits))
    )
    return (
        tagged.groupBy("table_name", *VISIT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unknown_facility_rows(facilities: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table and facility code that the facility dimension lacks.

    Codes are counted per table first, so the anti-join sees one row per
    (table, code) instead of every fact row.
    """
    codes = None
    for name, df in tables.items():
        part = df.where(F.col("facility_code").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("facility_code").cast("int").alias("facility_code")
        )
        codes = part if codes is None else codes.unionByName(part)
    counted = codes.groupBy("table_name", "facility_code").agg(F.count(F.lit(1)).alias("rows"))
    return lookup_join(counted, facilities.select("facility_code"), "facility_code", how="left_anti").select(
        "table_name", "facility_code", "rows"
    )


def stays_multi_department(stays: DataFrame) -> DataFrame:
    """Valid admissions recorded under more than one department."""
    per_dept = (
        stays.where((F.col("is_valid") == config.VALID) & F.col("admission_no").isNotNull())
        .groupBy("facility_code", "admission_no", "dept_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_dept.groupBy("facility_code", "admission_no")
        .agg(F.count(F.lit(1)).cast("int").alias("departments"), F.sum("n").cast("long").alias("stay_rows"))
        .where(F.col("departments") > 1)
    )


def _with_reasons(df: DataFrame, reasons: list[tuple[str, object]]) -> DataFrame:
    """One output row per input row and reason that holds (map-only, no shuffle)."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons])
    return df.select(*df.columns, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("reason"))


def stay_time_anomalies(stays: DataFrame) -> DataFrame:
    """Stay rows with a discharge or entry before admission, or no admission number."""
    return _with_reasons(
        stays,
        [
            ("discharge_before_admit", F.col("discharge_ts") < F.col("admit_ts")),
            ("entry_before_admit", F.col("entry_ts") < F.col("admit_ts")),
            ("missing_admission_no", F.col("admission_no").isNull()),
        ],
    )


def lab_time_anomalies(requisitions: DataFrame) -> DataFrame:
    """Lab rows whose times contradict the request, sample and result order."""
    return _with_reasons(
        requisitions,
        [
            ("collected_before_requested", F.col("collected_ts") < F.col("requested_ts")),
            ("validated_without_collection", F.col("validated_ts").isNotNull() & F.col("collected_ts").isNull()),
            ("validated_before_collected", F.col("validated_ts") < F.col("collected_ts")),
            ("missing_requisition_no", F.col("requisition_no").isNull()),
        ],
    )


def late_entries(stays: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Rows entered after their event's month had closed, per table, facility and month."""

    def part(df: DataFrame, name: str, event: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            "facility_code",
            F.year(event).alias("year"),
            F.month(event).alias("month"),
            (F.col("entry_ts") >= next_month_start(event)).alias("late"),
        )

    rows = part(stays, "stays", "admit_ts").unionByName(part(requisitions, "requisitions", "requested_ts"))
    return rows.groupBy("table_name", "facility_code", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), count_when(F.col("late")).alias("late_rows")
    )


_VISIT_COLS_SQL = ", ".join(VISIT_COLUMNS)

# Check query: distinct rows present in both visit tables.
VISITS_LIVE_ARCHIVE_OVERLAP_SQL = f"""
WITH tagged AS (
  SELECT {_VISIT_COLS_SQL}, TRUE AS live FROM visits
  UNION ALL
  SELECT {_VISIT_COLS_SQL}, FALSE AS live FROM visits_archive
)
SELECT {_VISIT_COLS_SQL},
       CAST(count(*) FILTER (WHERE live) AS BIGINT) AS live_copies,
       CAST(count(*) FILTER (WHERE NOT live) AS BIGINT) AS archive_copies
FROM tagged GROUP BY ALL
HAVING count(*) FILTER (WHERE live) > 0 AND count(*) FILTER (WHERE NOT live) > 0
"""

# Check query: exact repeated rows within each visit table.
VISITS_REPEATED_ROWS_SQL = f"""
WITH tagged AS (
  SELECT 'visits' AS table_name, {_VISIT_COLS_SQL} FROM visits
  UNION ALL
  SELECT 'visits_archive' AS table_name, {_VISIT_COLS_SQL} FROM visits_archive
)
SELECT table_name, {_VISIT_COLS_SQL}, CAST(count(*) AS BIGINT) AS copies
FROM tagged GROUP BY ALL HAVING count(*) > 1
"""

# Check query: rows whose facility code is missing from the dimension.
UNKNOWN_FACILITY_ROWS_SQL = """
WITH codes AS (
  SELECT 'visits' AS table_name, facility_code FROM visits
  UNION ALL SELECT 'visits_archive', facility_code FROM visits_archive
  UNION ALL SELECT 'stays', facility_code FROM stays
  UNION ALL SELECT 'profiles', facility_code FROM profiles
  UNION ALL SELECT 'requisitions', facility_code FROM requisitions
  UNION ALL SELECT 'patients', facility_code FROM patients
  UNION ALL SELECT 'task_runs', facility_code FROM task_runs
)
SELECT table_name, CAST(facility_code AS INTEGER) AS facility_code, CAST(count(*) AS BIGINT) AS rows
FROM codes
WHERE facility_code IS NOT NULL AND facility_code NOT IN (SELECT facility_code FROM facilities)
GROUP BY ALL
"""

# Check query: admissions under more than one department.
STAYS_MULTI_DEPARTMENT_SQL = """
SELECT facility_code, admission_no, CAST(count(DISTINCT dept_code) AS INTEGER) AS departments,
       CAST(count(*) AS BIGINT) AS stay_rows
FROM stays WHERE is_valid = 1 AND admission_no IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT dept_code) > 1
"""

# Check query: impossible or missing stay values, one row per reason.
STAY_TIME_ANOMALIES_SQL = """
SELECT s.*, 'discharge_before_admit' AS reason FROM stays s WHERE discharge_ts < admit_ts
UNION ALL SELECT s.*, 'entry_before_admit' FROM stays s WHERE entry_ts < admit_ts
UNION ALL SELECT s.*, 'missing_admission_no' FROM stays s WHERE admission_no IS NULL
"""

# Check query: contradictory lab times, one row per reason.
LAB_TIME_ANOMALIES_SQL = """
SELECT r.*, 'collected_before_requested' AS reason FROM requisitions r WHERE collected_ts < requested_ts
UNION ALL SELECT r.*, 'validated_without_collection' FROM requisitions r
  WHERE validated_ts IS NOT NULL AND collected_ts IS NULL
UNION ALL SELECT r.*, 'validated_before_collected' FROM requisitions r WHERE validated_ts < collected_ts
UNION ALL SELECT r.*, 'missing_requisition_no' FROM requisitions r WHERE requisition_no IS NULL
"""

# Check query: late entries per table, facility and event month.
LATE_ENTRIES_SQL = """
WITH ev AS (
  SELECT 'stays' AS table_name, facility_code, admit_ts AS event_ts, entry_ts FROM stays
  UNION ALL
  SELECT 'requisitions', facility_code, requested_ts, entry_ts FROM requisitions
)
SELECT table_name, facility_code, CAST(year(event_ts) AS INTEGER) AS year,
       CAST(month(event_ts) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE entry_ts >= date_trunc('month', event_ts) + INTERVAL 1 MONTH) AS BIGINT) AS late_rows
FROM ev GROUP BY ALL
"""

# Check query: live and archived visits as one table.
UNION_LIVE_ARCHIVE_SQL = f"""
SELECT {_VISIT_COLS_SQL} FROM visits
UNION ALL
SELECT {_VISIT_COLS_SQL} FROM visits_archive
"""
