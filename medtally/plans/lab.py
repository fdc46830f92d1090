"""Laboratory reports.

Every requisitions row is one requested test.  Requests, collected samples
and validated results are three independent null-skipping counts over the
same rows, so samples or results can exceed requests.  The lab report keeps
the whole previous month (its last day included) and ignores ``is_valid``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from medtally.functions.dates import as_date, as_datetime, date_lit, in_range, report_window, where_between
from medtally.operators.relational import lookup_join
from medtally.sources.sinks import read_or_empty, replace_partitions

LAB_MEASURES = ("requests", "samples", "results")


def lab_counts(df: DataFrame, keys: Sequence) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("requisition_no").alias("requests"),
        F.count("collected_ts").alias("samples"),
        F.count("validated_ts").alias("results"),
    )


def requests_of_month(requisitions: DataFrame, as_of, facility: int | None = None) -> DataFrame:
    lo, hi = report_window(as_of, include_last_day=True)
    rows = where_between(requisitions, "requested_ts", lo, hi)
    if facility is not None:
        rows = rows.where(F.col("facility_code") == F.lit(facility))
    return rows


def lab_monthly(
    requisitions: DataFrame,
    facilities: DataFrame,
    as_of,
    facility: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Previous month's requests, samples and results per facility (and ``by``)."""
    counts = lab_counts(requests_of_month(requisitions, as_of, facility), ["facility_code", *by])
    names = facilities.select("facility_code", "facility_name")
    return lookup_join(counts, names, "facility_code").select(
        "facility_code", *by, "facility_name", *LAB_MEASURES
    )


def lab_monthly_history(requisitions: DataFrame, facilities: DataFrame, facility: int | None = None) -> DataFrame:
    """The lab report for every calendar month of request times."""
    rows = requisitions.where(F.col("requested_ts").isNotNull())
    if facility is not None:
        rows = rows.where(F.col("facility_code") == F.lit(facility))
    rows = rows.withColumn("year", F.year("requested_ts")).withColumn("month", F.month("requested_ts"))
    counts = lab_counts(rows, ["facility_code", "year", "month"])
    names = facilities.select("facility_code", "facility_name")
    return lookup_join(counts, names, "facility_code").select(
        "facility_code", "facility_name", "year", "month", *LAB_MEASURES
    )


def lab_daily_counts(requisitions: DataFrame) -> DataFrame:
    """Requests, samples and results per facility and request day."""
    rows = requisitions.where(F.col("requested_ts").isNotNull()).withColumn(
        "request_date", F.to_date("requested_ts")
    )
    return lab_counts(rows, ["facility_code", "request_date"])


def lab_distinct_requisitions_monthly(requisitions: DataFrame, as_of, facility: int | None = None) -> DataFrame:
    """Distinct requisitions of the previous month, with sample and full-report counts.

    A requisition has a sample when any of its test rows was collected and is
    fully reported when every one of its test rows was validated.  The first
    aggregation is keyed by requisition, so a busy facility spreads over many
    tasks; the second sums one row per requisition.
    """
    rows = requests_of_month(requisitions, as_of, facility).where(F.col("requisition_no").isNotNull())
    per_requisition = rows.groupBy("facility_code", "requisition_no").agg(
        F.max(F.col("collected_ts").isNotNull().cast("int")).alias("has_sample"),
        F.min(F.col("validated_ts").isNotNull().cast("int")).alias("all_validated"),
    )
    return per_requisition.groupBy("facility_code").agg(
        F.count(F.lit(1)).alias("requisitions"),
        F.sum("has_sample").cast("long").alias("with_sample"),
        F.sum("all_validated").cast("long").alias("fully_reported"),
    )


def lab_turnaround_monthly(requisitions: DataFrame) -> DataFrame:
    """Hours from request to validated result per facility, test and request month.

    Rows with a result validated at or after the request count; the mean is
    the exact microsecond sum divided once, so it does not depend on the order
    in which partial sums were combined.
    """
    micros = F.expr("timestampdiff(MICROSECOND, requested_ts, validated_ts)")
    rows = requisitions.where(
        F.col("validated_ts").isNotNull() & F.col("requested_ts").isNotNull() & (F.col("validated_ts") >= F.col("requested_ts"))
    ).select(
        "facility_code",
        "test_code",
        F.year("requested_ts").alias("year"),
        F.month("requested_ts").alias("month"),
        micros.alias("micros"),
    )
    out = rows.groupBy("facility_code", "test_code", "year", "month").agg(
        F.count(F.lit(1)).alias("results"), F.sum("micros").alias("_sum"), F.max("micros").alias("_max")
    )
    return out.select(
        "facility_code",
        "test_code",
        "year",
        "month",
        "results",
        (F.col("_sum") / (F.col("results") * F.lit(3_600_000_000))).alias("mean_turnaround_hours"),
        (F.col("_max") / F.lit(3_600_000_000)).alias("max_turnaround_hours"),
    )


def lab_turnaround_percentiles(requisitions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile request-to-result hours per facility and test.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), so a busy
    facility's values are never gathered in one task; each returned value is
    one of the group's own values whose rank is within about ``1/accuracy`` of
    the group size from the exact rank.
    """
    hours = F.expr("timestampdiff(MICROSECOND, requested_ts, validated_ts)") / F.lit(3_600_000_000)
    rows = requisitions.where(
        F.col("validated_ts").isNotNull() & F.col("requested_ts").isNotNull() & (F.col("validated_ts") >= F.col("requested_ts"))
    ).select("facility_code", "test_code", hours.alias("hours"))
    return rows.groupBy("facility_code", "test_code").agg(
        F.count(F.lit(1)).alias("results"),
        F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"),
    )


REVISION_KEYS = ["facility_code", "year", "month"]


def lab_changes(requisitions: DataFrame, facilities: DataFrame, day=None) -> DataFrame:
    """By how much each facility's monthly lab figures grew on each ``change_day``, or on ``day`` alone.

    A request counts from its entry on, a sample and a result from when they were both made
    and entered.  For one day, only rows with a time on that day are read.
    """
    rows = requisitions.join(facilities.select("facility_code").distinct(), "facility_code", "left_semi")
    times = ["entry_ts", "collected_ts", "validated_ts"]
    if day is not None:
        start, end = as_datetime(as_date(day).isoformat()), as_datetime(as_date(day).isoformat()) + timedelta(days=1)
        rows = rows.where(reduce(Column.__or__, [in_range(ts, start, end) for ts in times]))
    since = lambda ts: F.greatest(F.to_date("entry_ts"), F.to_date(ts))
    change = lambda counted, ts, figure: F.when(
        F.col(counted).isNotNull(), F.struct(since(ts).alias("change_day"), *[F.lit(int(f == figure)).alias(f) for f in LAB_MEASURES])
    )
    changes = F.array_compact(F.array(*[change(c, ts, f) for c, ts, f in zip(["requisition_no", *times[1:]], times, LAB_MEASURES, strict=True)]))
    found = rows.select("facility_code", F.year("requested_ts").alias("year"), F.month("requested_ts").alias("month"), F.inline(changes))
    if day is not None:
        found = found.where(F.col("change_day") == date_lit(day))
    return found.groupBy(*REVISION_KEYS, "change_day").agg(*[F.sum(f).alias(f) for f in LAB_MEASURES])


def store_revisions(changes: DataFrame, path: str) -> DataFrame:
    """Add changes to the stored history at ``path``; returns the whole history.

    The history has each month's totals at the end of every day on which one changed.  Only
    the totals before the first new day are read, never the requisitions behind them, and
    the new days replace what was stored for them, so they may be taken in again.
    """
    schema = T.StructType([*[T.StructField(k, T.IntegerType()) for k in REVISION_KEYS], *[T.StructField(f, T.LongType()) for f in LAB_MEASURES], T.StructField("change_day", T.DateType())])
    stored = read_or_empty(changes.sparkSession, path, schema)
    first = changes.agg(F.min("change_day")).first()[0]
    if first is None:
        return stored
    before = stored.where(F.col("change_day") < date_lit(first)).groupBy(*REVISION_KEYS).agg(*[F.max(f).alias(f) for f in LAB_MEASURES])
    so_far = Window.partitionBy(*REVISION_KEYS).orderBy(F.col("change_day").asc_nulls_first())
    both = changes.unionByName(before.withColumn("change_day", F.lit(None).cast("date")))
    totals = both.select(*REVISION_KEYS, *[F.sum(f).over(so_far).alias(f) for f in LAB_MEASURES], "change_day").where("change_day IS NOT NULL")
    # New days are later than all that is read here or replace their own partitions, so nothing is overwritten while it is read.
    replace_partitions(totals.hint("rebalance", "change_day"), path, ["change_day"])
    return read_or_empty(changes.sparkSession, path, schema)


# Check query: the previous month's lab report (whole month).
LAB_MONTHLY_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('month', {as_of}) AS TIMESTAMP) - INTERVAL 1 MONTH AS m1,
         CAST(date_trunc('month', {as_of}) AS TIMESTAMP) AS m0
)
SELECT r.facility_code, f.facility_name,
       CAST(count(r.requisition_no) AS BIGINT) AS requests,
       CAST(count(r.collected_ts) AS BIGINT) AS samples,
       CAST(count(r.validated_ts) AS BIGINT) AS results
FROM requisitions r, bounds b, facilities f
WHERE r.facility_code = f.facility_code
  AND r.requested_ts >= b.m1 AND r.requested_ts < b.m0
  AND ({facility} IS NULL OR r.facility_code = {facility})
GROUP BY r.facility_code, f.facility_name
"""

# Check query: the previous month's lab report per test code.
LAB_MONTHLY_BY_TEST_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('month', {as_of}) AS TIMESTAMP) - INTERVAL 1 MONTH AS m1,
         CAST(date_trunc('month', {as_of}) AS TIMESTAMP) AS m0
)
SELECT r.facility_code, r.test_code, f.facility_name,
       CAST(count(r.requisition_no) AS BIGINT) AS requests,
       CAST(count(r.collected_ts) AS BIGINT) AS samples,
       CAST(count(r.validated_ts) AS BIGINT) AS results
FROM requisitions r, bounds b, facilities f
WHERE r.facility_code = f.facility_code
  AND r.requested_ts >= b.m1 AND r.requested_ts < b.m0
  AND ({facility} IS NULL OR r.facility_code = {facility})
GROUP BY r.facility_code, r.test_code, f.facility_name
"""

# Check query: the lab report for every month of request times.
LAB_MONTHLY_HISTORY_SQL = """
SELECT r.facility_code, f.facility_name,
       CAST(year(r.requested_ts) AS INTEGER) AS year, CAST(month(r.requested_ts) AS INTEGER) AS month,
       CAST(count(r.requisition_no) AS BIGINT) AS requests,
       CAST(count(r.collected_ts) AS BIGINT) AS samples,
       CAST(count(r.validated_ts) AS BIGINT) AS results
FROM requisitions r JOIN facilities f ON r.facility_code = f.facility_code
WHERE r.requested_ts IS NOT NULL
GROUP BY ALL
"""

# Check query: requests, samples and results per facility and request day.
LAB_DAILY_COUNTS_SQL = """
SELECT facility_code, CAST(requested_ts AS DATE) AS request_date,
       CAST(count(requisition_no) AS BIGINT) AS requests,
       CAST(count(collected_ts) AS BIGINT) AS samples,
       CAST(count(validated_ts) AS BIGINT) AS results
FROM requisitions WHERE requested_ts IS NOT NULL
GROUP BY ALL
"""

# Check query: distinct requisitions of the previous month.
LAB_DISTINCT_REQUISITIONS_MONTHLY_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('month', {as_of}) AS TIMESTAMP) - INTERVAL 1 MONTH AS m1,
         CAST(date_trunc('month', {as_of}) AS TIMESTAMP) AS m0
), per_req AS (
  SELECT r.facility_code, r.requisition_no,
         bool_or(r.collected_ts IS NOT NULL) AS has_sample,
         bool_and(r.validated_ts IS NOT NULL) AS all_validated
  FROM requisitions r, bounds b
  WHERE r.requested_ts >= b.m1 AND r.requested_ts < b.m0 AND r.requisition_no IS NOT NULL
    AND ({facility} IS NULL OR r.facility_code = {facility})
  GROUP BY 1, 2
)
SELECT facility_code, CAST(count(*) AS BIGINT) AS requisitions,
       CAST(count(*) FILTER (WHERE has_sample) AS BIGINT) AS with_sample,
       CAST(count(*) FILTER (WHERE all_validated) AS BIGINT) AS fully_reported
FROM per_req GROUP BY facility_code
"""

# Check query: request-to-result hours per facility, test and request month.
LAB_TURNAROUND_MONTHLY_SQL = """
WITH r AS (
  SELECT facility_code, test_code, CAST(year(requested_ts) AS INTEGER) AS year,
         CAST(month(requested_ts) AS INTEGER) AS month, epoch_us(validated_ts) - epoch_us(requested_ts) AS micros
  FROM requisitions
  WHERE validated_ts IS NOT NULL AND requested_ts IS NOT NULL AND validated_ts >= requested_ts
)
SELECT facility_code, test_code, year, month, CAST(count(*) AS BIGINT) AS results,
       CAST(sum(micros) AS DOUBLE) / (count(*) * 3600000000) AS mean_turnaround_hours,
       CAST(max(micros) AS DOUBLE) / 3600000000 AS max_turnaround_hours
FROM r GROUP BY ALL
"""

# Check query: every change from the day on which it counts, summed up over the days.
LAB_REPORT_REVISIONS_SQL = """
WITH known AS (SELECT r.*, year(requested_ts) AS y, month(requested_ts) AS m FROM requisitions r SEMI JOIN facilities USING (facility_code)),
changes AS (
  SELECT facility_code, y, m, entry_ts::DATE AS d, 1 AS a, 0 AS b, 0 AS c FROM known WHERE requisition_no IS NOT NULL
  UNION ALL SELECT facility_code, y, m, greatest(entry_ts::DATE, collected_ts::DATE), 0, 1, 0 FROM known WHERE collected_ts IS NOT NULL
  UNION ALL SELECT facility_code, y, m, greatest(entry_ts::DATE, validated_ts::DATE), 0, 0, 1 FROM known WHERE validated_ts IS NOT NULL
), daily AS (SELECT facility_code, y, m, d, sum(a) AS a, sum(b) AS b, sum(c) AS c FROM changes GROUP BY ALL)
SELECT facility_code, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, d AS change_day,
       CAST(sum(a) OVER w AS BIGINT) AS requests, CAST(sum(b) OVER w AS BIGINT) AS samples, CAST(sum(c) OVER w AS BIGINT) AS results
FROM daily WINDOW w AS (PARTITION BY facility_code, y, m ORDER BY d)
"""
