"""Inpatient reports: admissions, discharges and discharge summaries.

All three parts keep valid stays by *entry* time (the previous month, its last
day left out by default) and bucket them by *admission* or *discharge* month,
so one run can yield several months.  Admissions and summarised discharges are
distinct (department, admission, day, facility) tuples; discharges are rows.
The report joins the three parts on facility, year and month, so a month
missing from any part is absent.

Scale notes: the distinct steps shuffle on the whole tuple, which spreads a
busy facility; the summary check is a left-semi join on (facility, patient,
admission) that never multiplies rows, with AQE splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtally import config
from medtally.functions.dates import is_last_day_of_month, report_window, where_between
from medtally.functions.values import rounded_percent
from medtally.operators.relational import anti_join, lookup_join, semi_join, split_null_keys

MATCH_KEYS = ["facility_code", "patient_id", "admission_no"]
PART_KEYS = ["facility_code", "year", "month"]


def valid_stays(stays: DataFrame, facility: int | None = None) -> DataFrame:
    rows = stays.where(F.col("is_valid") == config.VALID)
    if facility is not None:
        rows = rows.where(F.col("facility_code") == F.lit(facility))
    return rows


def stays_entered(stays: DataFrame, as_of, facility: int | None = None, include_last_day: bool = False) -> DataFrame:
    lo, hi = report_window(as_of, include_last_day)
    return where_between(valid_stays(stays, facility), "entry_ts", lo, hi)


def final_summaries(profiles: DataFrame) -> DataFrame:
    """Match keys of valid, final discharge-summary documents."""
    return profiles.where(
        (F.col("is_valid") == config.VALID)
        & (F.col("profile_status") == config.FINAL_STATUS)
        & (F.col("profile_type") == config.DISCHARGE_SUMMARY_TYPE)
    ).select(*MATCH_KEYS)


def _bucket(ts: str) -> list[Column]:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def admissions_by_month(kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    tuples = kept.select(
        *extra, "dept_code", "admission_no", F.to_date("admit_ts").alias("admit_date"), "facility_code"
    ).distinct()
    return tuples.groupBy(*extra, "facility_code", *_bucket("admit_date")).agg(
        F.count(F.lit(1)).alias("admissions")
    )


def discharges_by_month(kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return (
        kept.where(F.col("discharge_ts").isNotNull())
        .groupBy(*extra, "facility_code", *_bucket("discharge_ts"))
        .agg(F.count("admission_no").alias("discharges"))
    )


def summaries_by_month(kept: DataFrame, profiles: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    discharged = kept.where(F.col("discharge_ts").isNotNull())
    matched = semi_join(discharged, final_summaries(profiles), MATCH_KEYS)
    tuples = matched.select(
        *extra, "dept_code", "admission_no", F.to_date("discharge_ts").alias("discharge_date"), "facility_code"
    ).distinct()
    return tuples.groupBy(*extra, "facility_code", *_bucket("discharge_date")).agg(
        F.count(F.lit(1)).alias("summaries")
    )


def admissions_monthly(stays: DataFrame, as_of, facility: int | None = None, include_last_day: bool = False) -> DataFrame:
    """Distinct admissions entered last month, by admission month."""
    return admissions_by_month(stays_entered(stays, as_of, facility, include_last_day)).select(
        *PART_KEYS, "admissions"
    )


def discharges_monthly(stays: DataFrame, as_of, facility: int | None = None, include_last_day: bool = False) -> DataFrame:
    """Discharge rows entered last month, by discharge month, not de-duplicated."""
    return discharges_by_month(stays_entered(stays, as_of, facility, include_last_day)).select(
        *PART_KEYS, "discharges"
    )


def discharge_summaries_monthly(
    stays: DataFrame, profiles: DataFrame, as_of, facility: int | None = None, include_last_day: bool = False
) -> DataFrame:
    """Distinct discharges entered last month that have a final summary."""
    return summaries_by_month(stays_entered(stays, as_of, facility, include_last_day), profiles).select(
        *PART_KEYS, "summaries"
    )


def _report(
    kept: DataFrame, profiles: DataFrame, facilities: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Admissions, discharges, summaries and summary percentage in one pass over the stays.

    Every stay is an admission event and, once it has ended, a discharge event.
    Events of one admission, department and day are counted together first.  Only
    months with admissions, discharges and summaries are reported.
    """
    summarised = final_summaries(profiles).distinct().withColumn("summarised", F.lit(True))
    flagged = kept.join(summarised, MATCH_KEYS, "left")  # rows without an admission number still spread by patient
    event = lambda ts, left: F.struct(F.to_date(ts).alias("day"), F.lit(left).alias("left"))
    events = F.array_compact(F.array(event("admit_ts", False), F.when(F.col("discharge_ts").isNotNull(), event("discharge_ts", True))))
    cases = (
        flagged.select(*extra, "facility_code", "dept_code", "admission_no", "summarised", F.inline(events))
        .groupBy(*extra, "facility_code", "dept_code", "admission_no", "day", "left")
        .agg(F.count("admission_no").alias("rows"), F.max("summarised").alias("summarised"))
    )
    months = cases.groupBy(*extra, "facility_code", *_bucket("day")).agg(
        F.count_if(~F.col("left")).alias("admissions"),
        F.coalesce(F.sum(F.when(F.col("left"), F.col("rows"))), F.lit(0)).alias("discharges"),
        F.count_if(F.col("left") & F.col("summarised")).alias("summaries"),
    )
    names = facilities.select("facility_code", "facility_name")
    return lookup_join(months.where("admissions > 0 and summaries > 0"), names, "facility_code", how="left").withColumn(
        "summary_pct", rounded_percent("summaries", "discharges")
    )


def inpatient_monthly(
    stays: DataFrame,
    profiles: DataFrame,
    facilities: DataFrame,
    as_of,
    facility: int | None = None,
    include_last_day: bool = False,
) -> DataFrame:
    """Previous month's admissions, discharges, summaries and summary percentage."""
    report = _report(stays_entered(stays, as_of, facility, include_last_day), profiles, facilities)
    return report.select(
        "month", "year", "facility_code", "facility_name", "admissions", "discharges", "summaries", "summary_pct"
    )


def inpatient_monthly_history(
    stays: DataFrame, profiles: DataFrame, facilities: DataFrame, facility: int | None = None
) -> DataFrame:
    """The inpatient report for every report month at once.

    The report month is the entry month; entries on a month's last day are
    left out, as a monthly run would leave them out.
    """
    extra = ("report_year", "report_month")
    kept = (
        valid_stays(stays, facility)
        .where(F.col("entry_ts").isNotNull() & ~is_last_day_of_month("entry_ts"))
        .withColumn("report_year", F.year("entry_ts"))
        .withColumn("report_month", F.month("entry_ts"))
    )
    return _report(kept, profiles, facilities, extra).select(
        "report_year",
        "report_month",
        "facility_code",
        "year",
        "month",
        "facility_name",
        "admissions",
        "discharges",
        "summaries",
        "summary_pct",
    )


def discharges_without_summary(
    stays: DataFrame, profiles: DataFrame, as_of, facility: int | None = None
) -> DataFrame:
    """Discharges entered last month with no final summary, one row per distinct case."""
    discharged = stays_entered(stays, as_of, facility).where(F.col("discharge_ts").isNotNull())
    missing = anti_join(discharged, final_summaries(profiles), MATCH_KEYS)
    return missing.select(
        "facility_code", "dept_code", "admission_no", "patient_id", F.to_date("discharge_ts").alias("discharge_date")
    ).distinct()


def summary_compliance_by_department(stays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of discharges with a final summary per facility, department and month.

    One pass: every discharged valid stay is flagged by a left join on the
    distinct match keys (rows with a null key skip the join: they never
    match), then the distinct tuples carry the flag ``max``-ed over their rows.
    """
    discharged = valid_stays(stays).where(F.col("discharge_ts").isNotNull())
    keyed, unkeyed = split_null_keys(discharged, MATCH_KEYS)
    keys = final_summaries(profiles).distinct().withColumn("matched", F.lit(True))
    flagged = (
        keyed.join(keys, MATCH_KEYS, "left")
        .unionByName(unkeyed.withColumn("matched", F.lit(None).cast("boolean")))
        .select(
            "facility_code",
            "dept_code",
            "admission_no",
            F.to_date("discharge_ts").alias("discharge_date"),
            F.coalesce("matched", F.lit(False)).cast("int").alias("matched"),
        )
    )
    tuples = flagged.groupBy("facility_code", "dept_code", "admission_no", "discharge_date").agg(
        F.max("matched").alias("matched")
    )
    out = tuples.groupBy("facility_code", "dept_code", *_bucket("discharge_date")).agg(
        F.count(F.lit(1)).alias("discharges"), F.sum("matched").cast("long").alias("summarised")
    )
    return out.withColumn("summary_pct", rounded_percent("summarised", "discharges"))


def length_of_stay_monthly(stays: DataFrame) -> DataFrame:
    """Discharged admissions per facility and discharge month with their length of stay.

    An admission recorded under several departments is one admission: its
    stay runs from the earliest admission to the latest discharge of its
    valid rows, and it is discharged only when it is in every department.  Admissions discharged before they were admitted are left out
    (they are reported by the stay anomaly check).  The first aggregation is
    keyed by admission, so a busy facility spreads over many tasks.
    """
    per_admission = (
        valid_stays(stays)
        .where(F.col("admission_no").isNotNull())
        .groupBy("facility_code", "admission_no")
        .agg(
            F.min("admit_ts").alias("admit_ts"),
            F.max("discharge_ts").alias("discharge_ts"),
            F.bool_or(F.col("discharge_ts").isNull()).alias("open"),
        )
        .where(~F.col("open") & (F.col("discharge_ts") >= F.col("admit_ts")))
        .select(
            "facility_code",
            F.year("discharge_ts").alias("year"),
            F.month("discharge_ts").alias("month"),
            F.expr("timestampdiff(MICROSECOND, admit_ts, discharge_ts)").alias("micros"),
        )
    )
    day = F.lit(86_400_000_000)
    out = per_admission.groupBy("facility_code", "year", "month").agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("micros").alias("_sum"), F.max("micros").alias("_max")
    )
    return out.select(
        "facility_code",
        "year",
        "month",
        "admissions",
        (F.col("_sum") / (F.col("admissions") * day)).alias("mean_stay_days"),
        (F.col("_max") / day).alias("max_stay_days"),
    )


_PARTS_SQL = """
bounds AS (
  SELECT CAST(date_trunc('month', {as_of}) AS TIMESTAMP) - INTERVAL 1 MONTH AS m1,
         CAST(date_trunc('month', {as_of}) AS TIMESTAMP) AS m0
), kept AS (
  SELECT s.* FROM stays s, bounds b
  WHERE s.is_valid = 1 AND ({facility} IS NULL OR s.facility_code = {facility})
    AND s.entry_ts >= b.m1
    AND s.entry_ts < CASE WHEN {include_last_day} THEN b.m0 ELSE b.m0 - INTERVAL 1 DAY END
), adm AS (
  SELECT facility_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS admissions
  FROM (SELECT DISTINCT dept_code, admission_no, CAST(admit_ts AS DATE) AS d, facility_code FROM kept) t
  GROUP BY ALL
), dis AS (
  SELECT facility_code, CAST(year(discharge_ts) AS INTEGER) AS year, CAST(month(discharge_ts) AS INTEGER) AS month,
         CAST(count(admission_no) AS BIGINT) AS discharges
  FROM kept WHERE discharge_ts IS NOT NULL GROUP BY ALL
), summ AS (
  SELECT facility_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS summaries
  FROM (
    SELECT DISTINCT k.dept_code, k.admission_no, CAST(k.discharge_ts AS DATE) AS d, k.facility_code
    FROM kept k
    WHERE k.discharge_ts IS NOT NULL AND EXISTS (
      SELECT 1 FROM profiles p
      WHERE p.is_valid = 1 AND p.profile_status = 2 AND p.profile_type = 16
        AND p.facility_code = k.facility_code AND p.patient_id = k.patient_id
        AND p.admission_no = k.admission_no)
  ) t
  GROUP BY ALL
)
"""

# Check query: distinct admissions entered last month, by admission month.
ADMISSIONS_MONTHLY_SQL = "WITH " + _PARTS_SQL + "SELECT facility_code, year, month, admissions FROM adm"

# Check query: discharge rows entered last month, by discharge month.
DISCHARGES_MONTHLY_SQL = "WITH " + _PARTS_SQL + "SELECT facility_code, year, month, discharges FROM dis"

# Check query: distinct summarised discharges entered last month.
DISCHARGE_SUMMARIES_MONTHLY_SQL = "WITH " + _PARTS_SQL + "SELECT facility_code, year, month, summaries FROM summ"

# Check query: the inpatient report of the previous month.
INPATIENT_MONTHLY_SQL = (
    "WITH "
    + _PARTS_SQL
    + """
SELECT a.month, a.year, a.facility_code, f.facility_name, a.admissions, d.discharges, s.summaries,
       CAST(CASE WHEN d.discharges = 0 THEN NULL
                 ELSE (200 * s.summaries + d.discharges) // (2 * d.discharges) END AS INTEGER) AS summary_pct
FROM adm a
JOIN dis d ON a.facility_code = d.facility_code AND a.year = d.year AND a.month = d.month
JOIN summ s ON a.facility_code = s.facility_code AND a.year = s.year AND a.month = s.month
LEFT JOIN facilities f ON a.facility_code = f.facility_code
"""
)

# Check query: the inpatient report for every report month.
INPATIENT_MONTHLY_HISTORY_SQL = """
WITH kept AS (
  SELECT *, CAST(year(entry_ts) AS INTEGER) AS ry, CAST(month(entry_ts) AS INTEGER) AS rm FROM stays
  WHERE is_valid = 1 AND entry_ts IS NOT NULL AND CAST(entry_ts AS DATE) <> last_day(CAST(entry_ts AS DATE))
), adm AS (
  SELECT ry, rm, facility_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS admissions
  FROM (SELECT DISTINCT ry, rm, dept_code, admission_no, CAST(admit_ts AS DATE) AS d, facility_code FROM kept) t
  GROUP BY ALL
), dis AS (
  SELECT ry, rm, facility_code, CAST(year(discharge_ts) AS INTEGER) AS year,
         CAST(month(discharge_ts) AS INTEGER) AS month, CAST(count(admission_no) AS BIGINT) AS discharges
  FROM kept WHERE discharge_ts IS NOT NULL GROUP BY ALL
), summ AS (
  SELECT ry, rm, facility_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS summaries
  FROM (
    SELECT DISTINCT k.ry, k.rm, k.dept_code, k.admission_no, CAST(k.discharge_ts AS DATE) AS d, k.facility_code
    FROM kept k
    WHERE k.discharge_ts IS NOT NULL AND EXISTS (
      SELECT 1 FROM profiles p
      WHERE p.is_valid = 1 AND p.profile_status = 2 AND p.profile_type = 16
        AND p.facility_code = k.facility_code AND p.patient_id = k.patient_id
        AND p.admission_no = k.admission_no)
  ) t
  GROUP BY ALL
)
SELECT a.ry AS report_year, a.rm AS report_month, a.facility_code, a.year, a.month, f.facility_name,
       a.admissions, d.discharges, s.summaries,
       CAST(CASE WHEN d.discharges = 0 THEN NULL
                 ELSE (200 * s.summaries + d.discharges) // (2 * d.discharges) END AS INTEGER) AS summary_pct
FROM adm a
JOIN dis d USING (ry, rm, facility_code, year, month)
JOIN summ s USING (ry, rm, facility_code, year, month)
LEFT JOIN facilities f ON a.facility_code = f.facility_code
"""

# Check query: discharges entered last month without a final summary.
DISCHARGES_WITHOUT_SUMMARY_SQL = (
    "WITH "
    + _PARTS_SQL
    + """
SELECT DISTINCT k.facility_code, k.dept_code, k.admission_no, k.patient_id,
       CAST(k.discharge_ts AS DATE) AS discharge_date
FROM kept k
WHERE k.discharge_ts IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM profiles p
  WHERE p.is_valid = 1 AND p.profile_status = 2 AND p.profile_type = 16
    AND p.facility_code = k.facility_code AND p.patient_id = k.patient_id
    AND p.admission_no = k.admission_no)
"""
)

# Check query: summary share per facility, department and discharge month.
SUMMARY_COMPLIANCE_BY_DEPARTMENT_SQL = """
WITH flagged AS (
  SELECT s.facility_code, s.dept_code, s.admission_no, CAST(s.discharge_ts AS DATE) AS d,
         EXISTS (SELECT 1 FROM profiles p
                 WHERE p.is_valid = 1 AND p.profile_status = 2 AND p.profile_type = 16
                   AND p.facility_code = s.facility_code AND p.patient_id = s.patient_id
                   AND p.admission_no = s.admission_no) AS matched
  FROM stays s WHERE s.is_valid = 1 AND s.discharge_ts IS NOT NULL
), tuples AS (
  SELECT facility_code, dept_code, admission_no, d, bool_or(matched) AS matched FROM flagged GROUP BY ALL
)
SELECT facility_code, dept_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS discharges,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS summarised,
       CAST((200 * count(*) FILTER (WHERE matched) + count(*)) // (2 * count(*)) AS INTEGER) AS summary_pct
FROM tuples GROUP BY ALL
"""

# Check query: discharged admissions and their length of stay per discharge month.
LENGTH_OF_STAY_MONTHLY_SQL = """
WITH adm AS (
  SELECT facility_code, admission_no, min(admit_ts) AS admit_ts, max(discharge_ts) AS discharge_ts
  FROM stays WHERE is_valid = 1 AND admission_no IS NOT NULL
  GROUP BY ALL HAVING count(*) = count(discharge_ts)
), kept AS (
  SELECT facility_code, CAST(year(discharge_ts) AS INTEGER) AS year, CAST(month(discharge_ts) AS INTEGER) AS month,
         epoch_us(discharge_ts) - epoch_us(admit_ts) AS micros
  FROM adm WHERE discharge_ts >= admit_ts
)
SELECT facility_code, year, month, CAST(count(*) AS BIGINT) AS admissions,
       CAST(sum(micros) AS DOUBLE) / (count(*) * 86400000000) AS mean_stay_days,
       CAST(max(micros) AS DOUBLE) / 86400000000 AS max_stay_days
FROM kept GROUP BY ALL
"""
