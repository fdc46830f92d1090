"""Estimates of what is still to come: occupied beds, and rows that are entered late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medtally.functions.dates import as_date, date_lit
from medtally.plans.inpatient import valid_stays

WARD = ["facility_code", "ward_code"]


def ward_stays(stays: DataFrame) -> DataFrame:
    """``admitted`` and ``nights`` (null while in bed) of each patient's stay in a ward.

    Rows with the same ward, patient and admission date are one stay, which lasts until
    the latest discharge date, or has not ended if one of the rows has none.
    """
    left = F.when(F.count("discharge_ts") == F.count("*"), F.max(F.to_date("discharge_ts")))
    merged = valid_stays(stays).groupBy(*WARD, "patient_id", F.to_date("admit_ts").alias("admitted")).agg(left.alias("left"))
    return merged.select(*WARD, "admitted", F.date_diff("left", "admitted").alias("nights"))


def staying_shares(stays: DataFrame, day, by: list[str]) -> DataFrame:
    """How many patients in bed k days after admission were still there on the next date.

    Columns ``k`` and ``share`` for each group, from what was known on ``day``.
    """
    known = F.date_diff(date_lit(day), F.col("admitted")) - 1
    last = lambda less: F.least(F.coalesce(F.col("nights") - less, known), known)
    # A stay counts at every k up to its last one, so counts are summed from the far end.
    marks = F.inline(F.array(F.struct(last(1).alias("k"), F.lit(1).alias("there"), F.lit(0).alias("stayed")), F.struct(last(2).alias("k"), F.lit(0).alias("there"), F.lit(1).alias("stayed"))))
    ends = stays.select(*by, marks).where("k >= 0").groupBy(*by, "k").agg(F.sum("there").alias("there"), F.sum("stayed").alias("stayed"))
    longest = ends.groupBy(*by).agg(F.max("k").alias("longest"))
    every = longest.select(*by, F.explode(F.sequence(F.lit(0), "longest")).alias("k"))
    onward = Window.partitionBy(*by).orderBy(F.desc("k"))
    filled = every.join(ends, [*by, "k"], "left").withColumn("there", F.sum("there").over(onward)).withColumn("stayed", F.sum("stayed").over(onward))
    return filled.select(*by, "k", (F.coalesce("stayed", F.lit(0)) / F.col("there")).alias("share"))


def bed_occupancy_forecast(stays: DataFrame, day=None, horizon: int = 7) -> DataFrame:
    """Expected patients in bed for each ward and each of the ``horizon`` dates after ``day``.

    Patients in bed on ``day`` (default: the latest admission date) remain as long as
    earlier patients of the ward did who had been there for as many days; where the ward
    has no such patients, those of all wards count.  ``arriving`` adds patients who come
    later, at the ward's mean number for each date so far.
    """
    dates = valid_stays(stays).agg(F.to_date(F.min("admit_ts")), F.to_date(F.max("admit_ts"))).first()
    day = as_date(day or dates[1] or "1970-01-01")
    span = (day - (dates[0] or day)).days + 1
    merged = ward_stays(stays).where((F.col("admitted") <= date_lit(day)) & (F.col("nights").isNull() | (F.col("nights") > 0)))
    here = F.date_diff(date_lit(day), F.col("admitted"))
    present = merged.where(F.col("nights").isNull() | (F.col("nights") > here)).groupBy(*WARD, here.alias("start")).agg(F.count("*").alias("patients"))
    arrivals = merged.groupBy(*WARD).agg((F.count("*") / F.lit(max(span, 1))).alias("patients"))
    groups = present.select(*WARD, F.lit(False).alias("new"), "start", F.col("patients").cast("double").alias("patients")).unionByName(
        arrivals.select(*WARD, F.lit(True).alias("new"), F.lit(0).alias("start"), "patients")
    )
    steps = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("step")).withColumn("k", F.col("start") + F.col("step"))
    own = staying_shares(merged, day, WARD)
    overall = staying_shares(merged, day, []).withColumnRenamed("share", "overall")
    steps = steps.join(own, [*WARD, "k"], "left").join(overall, "k", "left").withColumn("share", F.coalesce("share", "overall", F.lit(1.0)))
    group = Window.partitionBy(*WARD, "new", "start").orderBy("step")
    stayed = F.product("share").over(group.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.product("share").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    # New patients of a date are all there on it, and those of the dates before as far as they stayed.
    expected = F.when(F.col("new"), F.sum("before").over(group)).otherwise(F.col("stayed")) * F.col("patients")
    found = steps.withColumn("stayed", stayed).withColumn("before", before).withColumn("expected", expected)
    part = lambda new: F.sum(F.when(F.col("new") == new, F.col("expected")).otherwise(0.0))
    return (
        found.groupBy(*WARD, F.date_add(date_lit(day), F.col("step") + 1).alias("forecast_day"))
        .agg(part(False).alias("remaining"), part(True).alias("arriving"))
        .withColumn("expected", F.col("remaining") + F.col("arriving"))
    )


def _entries(table: DataFrame, name: str, event: str) -> DataFrame:
    return table.select(F.lit(name).alias("table_name"), "facility_code", F.to_date(event).alias("event"), F.to_date("entry_ts").alias("entered"))


def late_entry_growth(known: DataFrame) -> DataFrame:
    """How many rows each known row stands for, by table and ``age`` of its event in days.

    ``known`` has table_name, age, delay and rows.  For every delay d, the rows that came
    within d days are compared with those that came sooner, among events old enough to tell.
    """
    counts = lambda column: known.groupBy("table_name", F.col(column).alias("d")).agg(F.sum("rows").alias(f"by_{column}"))
    longest = known.groupBy("table_name").agg(F.max("age").alias("longest"))
    grid = longest.select("table_name", F.explode(F.sequence(F.lit(0), "longest")).alias("d"))
    grid = grid.join(counts("age"), ["table_name", "d"], "left").join(counts("delay"), ["table_name", "d"], "left").fillna(0, ["by_age", "by_delay"])
    onward = Window.partitionBy("table_name").orderBy(F.desc("d"))
    sooner = F.sum("by_age").over(onward) - F.sum("by_delay").over(onward)  # a row's delay is never more than its age
    growth = F.when(F.col("sooner") > 0, (F.col("sooner") + F.col("by_delay")) / F.col("sooner")).otherwise(1.0)
    grown = grid.withColumn("sooner", sooner).withColumn("growth", growth)
    later = F.coalesce(F.product("growth").over(onward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    return grown.select("table_name", F.col("d").alias("age"), later.alias("stands_for"))


def late_entry_projection(stays: DataFrame, requisitions: DataFrame, day=None) -> DataFrame:
    """Rows so far and rows expected in the end, for each table, facility and month of the event.

    Estimated from how late rows used to come, as known on ``day`` (default: the latest event).
    """
    rows = _entries(stays, "stays", "admit_ts").union(_entries(requisitions, "requisitions", "requested_ts"))
    day = date_lit(as_date(day or rows.agg(F.max("event")).first()[0] or "1970-01-01"))
    delay = F.greatest(F.date_diff("entered", "event"), F.lit(0))
    known = (
        rows.where((F.col("event") <= day) & (F.col("entered") <= day))
        .groupBy("table_name", "facility_code", "event", F.date_diff(day, "event").alias("age"), delay.alias("delay"))
        .agg(F.count("*").alias("rows"))
    )
    worth = late_entry_growth(known.groupBy("table_name", "age", "delay").agg(F.sum("rows").alias("rows")))
    return (
        known.join(worth, ["table_name", "age"])
        .groupBy("table_name", "facility_code", F.year("event").alias("year"), F.month("event").alias("month"))
        .agg(F.sum("rows").alias("rows_so_far"), F.sum(F.col("rows") * F.col("stands_for")).alias("rows_expected"))
    )


# Check query: the forecast from the definition, with one row per stay and day in bed.
BED_OCCUPANCY_FORECAST_SQL = """
WITH valid AS (SELECT * FROM stays WHERE is_valid = 1),
day AS (SELECT CAST(max(admit_ts) AS DATE) AS d, CAST(min(admit_ts) AS DATE) AS first_day FROM valid),
s AS (
  SELECT facility_code, ward_code, patient_id, CAST(admit_ts AS DATE) AS a,
         CASE WHEN count(discharge_ts) = count(*) THEN CAST(max(discharge_ts) AS DATE) ELSE DATE '9999-01-01' END AS e
  FROM valid GROUP BY 1, 2, 3, 4
),
beds AS (
  SELECT s.*, CAST(k.k AS INTEGER) AS k FROM s, day, unnest(range(0, greatest(least(e, d + 1) - a, 0))) AS k(k)
),
own AS (
  SELECT facility_code, ward_code, k, avg(CASE WHEN e > a + k + 1 THEN 1.0 ELSE 0.0 END) AS r FROM beds, day WHERE a + k < d GROUP BY 1, 2, 3
),
overall AS (SELECT k, avg(CASE WHEN e > a + k + 1 THEN 1.0 ELSE 0.0 END) AS r FROM beds, day WHERE a + k < d GROUP BY 1),
wards AS (
  SELECT facility_code, ward_code, count(DISTINCT (patient_id, a)) * 1.0 / any_value(d - first_day + 1) AS rate FROM beds, day GROUP BY 1, 2
),
starts AS (
  SELECT facility_code, ward_code, k, count(*) AS n FROM beds, day WHERE a + k = d GROUP BY 1, 2, 3
  UNION ALL SELECT facility_code, ward_code, 0, -1 FROM wards
),
steps AS (
  SELECT x.facility_code, x.ward_code, x.k, x.n, CAST(h.h AS INTEGER) AS h,
         coalesce(product(coalesce(o.r, v.r, 1.0)) FILTER (WHERE i.i < h.h), 1.0) AS stayed
  FROM starts x CROSS JOIN range(0, 8) h(h) CROSS JOIN range(0, 8) i(i)
  LEFT JOIN own o ON o.facility_code = x.facility_code AND o.ward_code = x.ward_code AND o.k = x.k + i.i
  LEFT JOIN overall v ON v.k = x.k + i.i
  GROUP BY 1, 2, 3, 4, 5
),
expected AS (
  SELECT w.facility_code, w.ward_code, CAST(f.f AS INTEGER) AS f,
         coalesce(sum(p.n * p.stayed) FILTER (WHERE p.n > 0 AND p.h = f.f), 0.0) AS remaining,
         any_value(w.rate) * sum(p.stayed) FILTER (WHERE p.n = -1 AND p.h < f.f) AS arriving
  FROM wards w CROSS JOIN range(1, 8) f(f) JOIN steps p ON p.facility_code = w.facility_code AND p.ward_code = w.ward_code
  GROUP BY 1, 2, 3
)
SELECT facility_code, ward_code, d + f AS forecast_day, CAST(remaining AS DOUBLE) AS remaining,
       CAST(arriving AS DOUBLE) AS arriving, CAST(remaining + arriving AS DOUBLE) AS expected
FROM expected, day
"""

# Check query: the projection from the definition, comparing all rows for every delay.
LATE_ENTRY_PROJECTION_SQL = """
WITH every AS (
  SELECT 'stays' AS t, facility_code, CAST(admit_ts AS DATE) AS e, CAST(entry_ts AS DATE) AS n FROM stays
  UNION ALL SELECT 'requisitions', facility_code, CAST(requested_ts AS DATE), CAST(entry_ts AS DATE) FROM requisitions
),
day AS (SELECT max(e) AS d FROM every),
known AS (SELECT t, facility_code, e, d - e AS age, greatest(n - e, 0) AS delay FROM every, day WHERE e <= d AND n <= d),
delays AS (SELECT DISTINCT t, delay AS d FROM known WHERE delay > 0),
growth AS (
  SELECT g.t, g.d, count(*) FILTER (WHERE delay <= g.d) * 1.0 / nullif(count(*) FILTER (WHERE delay < g.d), 0) AS g
  FROM delays g JOIN known k ON k.t = g.t AND k.age >= g.d GROUP BY 1, 2
),
worth AS (
  SELECT a.t, a.age, coalesce(product(g.g), 1.0) AS w
  FROM (SELECT DISTINCT t, age FROM known) a LEFT JOIN growth g ON g.t = a.t AND g.d > a.age GROUP BY 1, 2
)
SELECT k.t AS table_name, facility_code, CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month,
       count(*) AS rows_so_far, CAST(sum(w) AS DOUBLE) AS rows_expected
FROM known k JOIN worth USING (t, age) GROUP BY 1, 2, 3, 4
"""
