"""Reports that follow patients and facilities over time: beds, returns and silences."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medtally.functions.dates import as_date, date_lit
from medtally.plans.inpatient import valid_stays


def bed_occupancy_daily(stays: DataFrame, start_day=None, end_day=None) -> DataFrame:
    """Patients in bed per facility, ward and day of the range (default: all admission days).

    The day of admission counts, the day of discharge does not.  A patient's stays
    that overlap in a ward are merged, then patients are counted by their arrivals
    and departures, so no row is made for each patient and day.
    """
    stays = valid_stays(stays)
    if start_day is None or end_day is None:
        first, last = stays.agg(F.to_date(F.min("admit_ts")), F.to_date(F.max("admit_ts"))).first()
        start_day, end_day = start_day or first, end_day or last
    if start_day is None:  # no stays at all
        start_day = end_day = "1970-01-01"
    start, after = date_lit(start_day), date_lit(as_date(end_day) + timedelta(days=1))
    spans = stays.select(
        "facility_code", "ward_code", "patient_id",
        F.greatest(F.to_date("admit_ts"), start).alias("day"),
        F.least(F.coalesce(F.to_date("discharge_ts"), after), after).alias("out"),
    ).where("out > day")
    patient = Window.partitionBy("facility_code", "ward_code", "patient_id").orderBy("day", "out")
    before = F.max("out").over(patient.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("opens", F.when(before.isNull() | (F.col("day") > before), 1).otherwise(0))
    merged = (
        opens.withColumn("stay", F.sum("opens").over(patient.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("facility_code", "ward_code", "patient_id", "stay")
        .agg(F.min("day").alias("day"), F.max("out").alias("out"))
    )
    moves = merged.select("facility_code", "ward_code", F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("out").alias("day"), F.lit(-1).alias("change"))
    ))).groupBy("facility_code", "ward_code", "day").agg(F.sum("change").alias("change"))
    ward = Window.partitionBy("facility_code", "ward_code").orderBy("day")
    levels = moves.select(
        "facility_code", "ward_code", "day",
        F.sum("change").over(ward).alias("patients"), F.lead("day").over(ward).alias("next"),
    ).where("patients > 0")
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    return levels.select("facility_code", "ward_code", days, "patients")


def readmissions_monthly(stays: DataFrame, days: int = 30) -> DataFrame:
    """Ended admissions per facility and month, and those followed by another within ``days``.

    An admission ends when the patient has left every department; it counts as
    followed if the same patient is admitted again, at any facility, after its end.
    """
    admissions = (
        valid_stays(stays).where("admission_no IS NOT NULL")
        .groupBy("facility_code", "admission_no", "patient_id")
        .agg(F.min("admit_ts").alias("start"), F.when(F.count_if(F.col("discharge_ts").isNull()) == 0, F.max("discharge_ts")).alias("end"))
        .where("end IS NULL OR end >= start")
    )
    # Later events come first; at the same moment, an end comes before the starts, which are not after it.
    moments = admissions.select("facility_code", "patient_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(False).alias("ends")), F.struct(F.col("end").alias("at"), F.lit(True).alias("ends"))
    ))).where("at IS NOT NULL")
    later = Window.partitionBy("patient_id").orderBy(F.desc("at"), F.desc("ends")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.min(F.when(~F.col("ends"), F.col("at"))).over(later)
    soon = F.col("next") <= F.timestamp_add("HOUR", F.lit(24 * days), F.col("at"))
    return (
        moments.withColumn("next", following).where("ends")
        .groupBy("facility_code", F.year("at").alias("year"), F.month("at").alias("month"))
        .agg(F.count("*").alias("discharged"), F.count_if(soon).alias("readmitted"))
    )


def entry_gaps(visits: DataFrame, archive: DataFrame, stays: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Runs of days on which a facility entered nothing, up to the source's last entry day."""
    entered = lambda df, source: df.where("entry_ts IS NOT NULL").select(F.lit(source).alias("source"), "facility_code", F.to_date("entry_ts").alias("day"))
    days = (
        entered(visits, "visits").union(entered(archive, "visits")).union(entered(stays, "stays"))
        .union(entered(requisitions, "requisitions")).distinct()
    )
    last = days.groupBy("source").agg(F.max("day").alias("last"))
    following = F.lead("day").over(Window.partitionBy("source", "facility_code").orderBy("day"))
    gaps = days.withColumn("next", following).join(last, "source").select(
        "source", "facility_code", F.date_add("day", 1).alias("gap_start"),
        F.coalesce(F.date_sub("next", 1), "last").alias("gap_end"), F.col("next").isNull().alias("ongoing"),
    )
    length = F.date_diff("gap_end", "gap_start") + 1
    return gaps.where("gap_end >= gap_start").select("source", "facility_code", "gap_start", "gap_end", length.alias("days"), "ongoing")


def entry_count_outliers(
    visits: DataFrame, archive: DataFrame, stays: DataFrame, requisitions: DataFrame, limit: float = 5, weeks: int = 8
) -> DataFrame:
    """Days on which a facility entered far more or fewer rows than on the same weekday before.

    The baseline is the median of the ``weeks`` weeks before, and the median deviation from
    it (at least 1) is the unit of ``score``; both shrug off single odd days.  Days without
    rows count as 0 from a facility's first entry to the source's last one.
    """
    entered = lambda df, source: df.where("entry_ts IS NOT NULL").select(F.lit(source).alias("source"), "facility_code", F.to_date("entry_ts").alias("day"))
    rows = entered(visits, "visits").union(entered(archive, "visits")).union(entered(stays, "stays")).union(entered(requisitions, "requisitions"))
    counts = rows.groupBy("source", "facility_code", "day").agg(F.count("*").alias("entries"))
    last = counts.groupBy("source").agg(F.max("day").alias("last"))
    spans = counts.groupBy("source", "facility_code").agg(F.min("day").alias("first")).join(last, "source")
    every = spans.select("source", "facility_code", F.explode(F.sequence("first", "last")).alias("day"))
    filled = every.join(counts, ["source", "facility_code", "day"], "left").fillna(0, ["entries"])
    before = Window.partitionBy("source", "facility_code", F.weekday("day")).orderBy("day").rowsBetween(-weeks, -1)
    judged = filled.withColumn("before", F.collect_list("entries").over(before)).where(F.size("before") == weeks)
    middle = lambda values: (F.get(F.array_sort(values), F.lit((weeks - 1) // 2)) + F.get(F.array_sort(values), F.lit(weeks // 2))) / 2
    judged = judged.withColumn("expected", middle(F.col("before")))
    spread = F.greatest(middle(F.transform("before", lambda n: F.abs(n - F.col("expected")))), F.lit(1.0))
    judged = judged.withColumn("score", (F.col("entries") - F.col("expected")) / spread)
    return judged.where(F.abs("score") > limit).select("source", "facility_code", "day", "entries", "expected", "score")


# Check query: every day of the calendar joined to the stays that cover it.
BED_OCCUPANCY_DAILY_SQL = """
WITH kept AS (SELECT * FROM stays WHERE is_valid = 1),
days AS (SELECT CAST(unnest(generate_series((SELECT min(admit_ts)::DATE FROM kept), (SELECT max(admit_ts)::DATE FROM kept), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT facility_code, ward_code, day, count(DISTINCT patient_id) AS patients
FROM kept JOIN days ON admit_ts::DATE <= day AND (discharge_ts IS NULL OR discharge_ts::DATE > day)
GROUP BY ALL
"""

# Check query: each ended admission looks for another one of its patient.
READMISSIONS_MONTHLY_SQL = """
WITH adm AS (
  SELECT facility_code, admission_no, patient_id, min(admit_ts) AS s,
         CASE WHEN count(*) = count(discharge_ts) THEN max(discharge_ts) END AS e
  FROM stays WHERE is_valid = 1 AND admission_no IS NOT NULL GROUP BY ALL
), kept AS (SELECT * FROM adm WHERE e IS NULL OR e >= s)
SELECT facility_code, CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month, count(*) AS discharged,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM kept o WHERE o.patient_id = kept.patient_id AND o.s > kept.e AND o.s <= kept.e + INTERVAL 720 HOUR)) AS readmitted
FROM kept WHERE e IS NOT NULL GROUP BY ALL
"""

# Check query: days without entry, numbered so that consecutive ones share a group.
ENTRY_GAPS_SQL = """
WITH days AS (
  SELECT 'visits' AS source, facility_code, entry_ts::DATE AS day FROM visits WHERE entry_ts IS NOT NULL
  UNION SELECT 'visits', facility_code, entry_ts::DATE FROM visits_archive WHERE entry_ts IS NOT NULL
  UNION SELECT 'stays', facility_code, entry_ts::DATE FROM stays WHERE entry_ts IS NOT NULL
  UNION SELECT 'requisitions', facility_code, entry_ts::DATE FROM requisitions WHERE entry_ts IS NOT NULL
), last AS (SELECT source, max(day) AS last FROM days GROUP BY ALL),
span AS (SELECT source, facility_code, min(day) AS first, any_value(last) AS last FROM days JOIN last USING (source) GROUP BY ALL),
silent AS (
  SELECT source, facility_code, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, last FROM span
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY source, facility_code ORDER BY day) AS INTEGER) AS run
  FROM silent ANTI JOIN days USING (source, facility_code, day)
)
SELECT source, facility_code, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days, max(day) = any_value(last) AS ongoing
FROM runs GROUP BY source, facility_code, run
"""

# Check query: each day of the calendar joined to the eight same weekdays before it.
ENTRY_COUNT_OUTLIERS_SQL = """
WITH entered AS (
  SELECT 'visits' AS source, facility_code, entry_ts FROM visits UNION ALL SELECT 'visits', facility_code, entry_ts FROM visits_archive
  UNION ALL SELECT 'stays', facility_code, entry_ts FROM stays UNION ALL SELECT 'requisitions', facility_code, entry_ts FROM requisitions
), counts AS (SELECT source, facility_code, entry_ts::DATE AS day, count(*) AS n FROM entered WHERE entry_ts IS NOT NULL GROUP BY ALL),
last AS (SELECT source, max(day) AS last FROM counts GROUP BY ALL),
span AS (SELECT source, facility_code, min(day) AS first, any_value(last) AS last FROM counts JOIN last USING (source) GROUP BY ALL),
days AS (SELECT source, facility_code, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT source, facility_code, day, coalesce(n, 0) AS n FROM days LEFT JOIN counts USING (source, facility_code, day)),
pairs AS (
  SELECT f.*, b.n AS before FROM filled f JOIN filled b
  ON b.source = f.source AND b.facility_code = f.facility_code AND b.day < f.day AND b.day >= f.day - 56 AND (f.day - b.day) % 7 = 0
), expected AS (SELECT source, facility_code, day, n, median(before) AS m, list(before) AS l FROM pairs GROUP BY ALL HAVING count(*) = 8),
spread AS (SELECT *, greatest(1, (SELECT median(abs(x - m)) FROM unnest(l) AS u(x))) AS s FROM expected)
SELECT source, facility_code, day, n AS entries, m AS expected, (n - m) / s AS score FROM spread WHERE abs(n - m) > 5 * s
"""
