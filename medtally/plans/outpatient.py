"""Outpatient visit reports.

A visit counts as *new* when its registration flag is 1 and as *returning*
when the flag is anything else but null; a null flag counts nowhere, so the
total is new plus returning, not the row count.  A new or returning visit is a
prescription visit when a prescription was issued.  Live and archived visits
are read as one table with every row kept: a visit stored in both counts
twice, as the monthly report has always counted it.

Plan shape: filters are pushed into both Parquet scans of the union, every
count is a partial aggregate before the one shuffle on the grouping keys, and
the facility names join after aggregation through :func:`lookup_join`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtally import config
from medtally.functions.dates import is_last_day_of_month, report_month, report_window, where_between
from medtally.functions.values import count_when
from medtally.operators.relational import lookup_join, union_live_archive

VISIT_MEASURES = ("new_visits", "returning_visits", "total_visits", "rx_visits")


def reportable_visits(visits: DataFrame, archive: DataFrame, facility: int | None = None) -> DataFrame:
    """Valid rows of both tables whose visit type is known and not excluded."""
    rows = union_live_archive(visits, archive).where(
        (F.col("is_valid") == config.VALID)
        & F.col("visit_type").isNotNull()
        & (F.col("visit_type") != config.EXCLUDED_VISIT_TYPE)
    )
    if facility is not None:
        rows = rows.where(F.col("facility_code") == F.lit(facility))
    return rows


def visit_counts(df: DataFrame, keys: Sequence) -> DataFrame:
    """New, returning, total and prescription visits per group."""
    new = F.col("reg_flag") == config.NEW_REGISTRATION
    returning = F.col("reg_flag") != config.NEW_REGISTRATION
    rx = F.col("reg_flag").isNotNull() & (F.col("is_confirmed") == config.PRESCRIPTION_ISSUED)
    return (
        df.groupBy(*keys)
        .agg(
            count_when(new).alias("new_visits"),
            count_when(returning).alias("returning_visits"),
            count_when(rx).alias("rx_visits"),
        )
        .withColumn("total_visits", F.col("new_visits") + F.col("returning_visits"))
    )


def outpatient_monthly(
    visits: DataFrame,
    archive: DataFrame,
    facilities: DataFrame,
    as_of,
    facility: int | None = None,
    include_last_day: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Previous month's outpatient report per facility (and ``by`` columns).

    Rows entered from the first day of the month before ``as_of``'s month up to,
    by default, the day before that month's last day.  Facilities missing from
    the dimension drop out.
    """
    lo, hi = report_window(as_of, include_last_day)
    m1, _ = report_month(as_of)
    kept = where_between(reportable_visits(visits, archive, facility), "entry_ts", lo, hi)
    counts = visit_counts(kept, ["facility_code", *by])
    names = facilities.select("facility_code", "facility_name")
    return lookup_join(counts, names, "facility_code").select(
        "facility_code",
        *by,
        "facility_name",
        *VISIT_MEASURES,
        F.lit(m1.month).cast("int").alias("month"),
        F.lit(m1.year).cast("int").alias("year"),
    )


def outpatient_monthly_history(
    visits: DataFrame, archive: DataFrame, facilities: DataFrame, facility: int | None = None
) -> DataFrame:
    """The monthly report for every month at once, in one pass.

    Each month keeps the rule of the monthly run: its last day is left out.
    """
    kept = (
        reportable_visits(visits, archive, facility)
        .where(F.col("entry_ts").isNotNull() & ~is_last_day_of_month("entry_ts"))
        .withColumn("year", F.year("entry_ts"))
        .withColumn("month", F.month("entry_ts"))
    )
    counts = visit_counts(kept, ["facility_code", "year", "month"])
    names = facilities.select("facility_code", "facility_name")
    return lookup_join(counts, names, "facility_code").select(
        "facility_code", "facility_name", "year", "month", *VISIT_MEASURES
    )


def outpatient_yearly_totals(monthly_history: DataFrame) -> DataFrame:
    """Yearly sums of the monthly report rows, with the number of months summed."""
    return monthly_history.groupBy("facility_code", "facility_name", "year").agg(
        *[F.sum(m).cast("long").alias(m) for m in VISIT_MEASURES],
        F.count(F.lit(1)).cast("int").alias("months"),
    )


def outpatient_daily_counts(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Visit counts per facility and entry day over the whole history."""
    kept = (
        reportable_visits(visits, archive)
        .where(F.col("entry_ts").isNotNull())
        .withColumn("entry_date", F.to_date("entry_ts"))
    )
    return visit_counts(kept, ["facility_code", "entry_date"]).select(
        "facility_code", "entry_date", *VISIT_MEASURES
    )


def _patient_months(visits: DataFrame, archive: DataFrame) -> DataFrame:
    return (
        reportable_visits(visits, archive)
        .where(F.col("entry_ts").isNotNull())
        .select(
            "facility_code",
            F.year("entry_ts").alias("year"),
            F.month("entry_ts").alias("month"),
            "patient_id",
        )
    )


def distinct_patients_monthly(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct patients per facility and calendar month.

    The distinct step shuffles on the patient as well as the group, so a busy
    facility spreads over many tasks before the per-month count.
    """
    return (
        _patient_months(visits, archive)
        .distinct()
        .groupBy("facility_code", "year", "month")
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def distinct_patients_monthly_approx(
    visits: DataFrame, archive: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of :func:`distinct_patients_monthly`.

    Sketches merge map-side, so the shuffle carries one small sketch per
    group and task instead of the patient ids.
    """
    return (
        _patient_months(visits, archive)
        .groupBy("facility_code", "year", "month")
        .agg(F.approx_count_distinct("patient_id", rsd=relative_sd).cast("double").alias("patients_estimate"))
    )


# Check query: the previous month's outpatient report.  Parameters: as_of,
# facility and include_last_day (true keeps the month's last day).
OUTPATIENT_MONTHLY_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('month', {as_of}) AS TIMESTAMP) - INTERVAL 1 MONTH AS m1,
         CAST(date_trunc('month', {as_of}) AS TIMESTAMP) AS m0
), visits_all AS (
  SELECT facility_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits
  UNION ALL
  SELECT facility_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits_archive
), kept AS (
  SELECT v.* FROM visits_all v, bounds b
  WHERE v.is_valid = 1 AND v.visit_type <> 3
    AND ({facility} IS NULL OR v.facility_code = {facility})
    AND v.entry_ts >= b.m1
    AND v.entry_ts < CASE WHEN {include_last_day} THEN b.m0 ELSE b.m0 - INTERVAL 1 DAY END
)
SELECT k.facility_code, f.facility_name,
       CAST(count(*) FILTER (WHERE reg_flag = 1) AS BIGINT) AS new_visits,
       CAST(count(*) FILTER (WHERE reg_flag <> 1) AS BIGINT) AS returning_visits,
       CAST(count(reg_flag) AS BIGINT) AS total_visits,
       CAST(count(*) FILTER (WHERE reg_flag IS NOT NULL AND is_confirmed = 2) AS BIGINT) AS rx_visits,
       CAST((SELECT month(m1) FROM bounds) AS INTEGER) AS month,
       CAST((SELECT year(m1) FROM bounds) AS INTEGER) AS year
FROM kept k JOIN facilities f ON k.facility_code = f.facility_code
GROUP BY k.facility_code, f.facility_name
"""

# Check query: the previous month's outpatient report per department.
OUTPATIENT_MONTHLY_BY_DEPARTMENT_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('month', {as_of}) AS TIMESTAMP) - INTERVAL 1 MONTH AS m1,
         CAST(date_trunc('month', {as_of}) AS TIMESTAMP) AS m0
), visits_all AS (
  SELECT facility_code, dept_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits
  UNION ALL
  SELECT facility_code, dept_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits_archive
), kept AS (
  SELECT v.* FROM visits_all v, bounds b
  WHERE v.is_valid = 1 AND v.visit_type <> 3
    AND ({facility} IS NULL OR v.facility_code = {facility})
    AND v.entry_ts >= b.m1 AND v.entry_ts < b.m0 - INTERVAL 1 DAY
)
SELECT k.facility_code, k.dept_code, f.facility_name,
       CAST(count(*) FILTER (WHERE reg_flag = 1) AS BIGINT) AS new_visits,
       CAST(count(*) FILTER (WHERE reg_flag <> 1) AS BIGINT) AS returning_visits,
       CAST(count(reg_flag) AS BIGINT) AS total_visits,
       CAST(count(*) FILTER (WHERE reg_flag IS NOT NULL AND is_confirmed = 2) AS BIGINT) AS rx_visits,
       CAST((SELECT month(m1) FROM bounds) AS INTEGER) AS month,
       CAST((SELECT year(m1) FROM bounds) AS INTEGER) AS year
FROM kept k JOIN facilities f ON k.facility_code = f.facility_code
GROUP BY k.facility_code, k.dept_code, f.facility_name
"""

# Check query: the monthly report for every month, each month's last day left out.
OUTPATIENT_MONTHLY_HISTORY_SQL = """
WITH visits_all AS (
  SELECT facility_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits
  UNION ALL
  SELECT facility_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits_archive
), kept AS (
  SELECT * FROM visits_all
  WHERE is_valid = 1 AND visit_type <> 3 AND entry_ts IS NOT NULL
    AND CAST(entry_ts AS DATE) <> last_day(CAST(entry_ts AS DATE))
)
SELECT k.facility_code, f.facility_name,
       CAST(year(entry_ts) AS INTEGER) AS year, CAST(month(entry_ts) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE reg_flag = 1) AS BIGINT) AS new_visits,
       CAST(count(*) FILTER (WHERE reg_flag <> 1) AS BIGINT) AS returning_visits,
       CAST(count(reg_flag) AS BIGINT) AS total_visits,
       CAST(count(*) FILTER (WHERE reg_flag IS NOT NULL AND is_confirmed = 2) AS BIGINT) AS rx_visits
FROM kept k JOIN facilities f ON k.facility_code = f.facility_code
GROUP BY ALL
"""

# Check query: yearly sums of the monthly history.
OUTPATIENT_YEARLY_TOTALS_SQL = (
    "WITH history AS ("
    + OUTPATIENT_MONTHLY_HISTORY_SQL
    + """)
SELECT facility_code, facility_name, year,
       CAST(sum(new_visits) AS BIGINT) AS new_visits,
       CAST(sum(returning_visits) AS BIGINT) AS returning_visits,
       CAST(sum(total_visits) AS BIGINT) AS total_visits,
       CAST(sum(rx_visits) AS BIGINT) AS rx_visits,
       CAST(count(*) AS INTEGER) AS months
FROM history GROUP BY facility_code, facility_name, year
"""
)

# Check query: visit counts per facility and entry day.
OUTPATIENT_DAILY_COUNTS_SQL = """
WITH visits_all AS (
  SELECT facility_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits
  UNION ALL
  SELECT facility_code, entry_ts, visit_type, reg_flag, is_confirmed, is_valid FROM visits_archive
)
SELECT facility_code, CAST(entry_ts AS DATE) AS entry_date,
       CAST(count(*) FILTER (WHERE reg_flag = 1) AS BIGINT) AS new_visits,
       CAST(count(*) FILTER (WHERE reg_flag <> 1) AS BIGINT) AS returning_visits,
       CAST(count(reg_flag) AS BIGINT) AS total_visits,
       CAST(count(*) FILTER (WHERE reg_flag IS NOT NULL AND is_confirmed = 2) AS BIGINT) AS rx_visits
FROM visits_all
WHERE is_valid = 1 AND visit_type <> 3 AND entry_ts IS NOT NULL
GROUP BY ALL
"""

# Check query: distinct patients per facility and calendar month.
DISTINCT_PATIENTS_MONTHLY_SQL = """
WITH visits_all AS (
  SELECT facility_code, entry_ts, patient_id, visit_type, is_valid FROM visits
  UNION ALL
  SELECT facility_code, entry_ts, patient_id, visit_type, is_valid FROM visits_archive
)
SELECT facility_code, CAST(year(entry_ts) AS INTEGER) AS year, CAST(month(entry_ts) AS INTEGER) AS month,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM visits_all
WHERE is_valid = 1 AND visit_type <> 3 AND entry_ts IS NOT NULL
GROUP BY ALL
"""

# Check query: first report row's facility labels.
FIRST_ROW_LABELS_SQL = (
    "WITH report AS ("
    + OUTPATIENT_MONTHLY_SQL
    + ") SELECT facility_code, facility_name FROM report ORDER BY facility_code LIMIT 1"
)
