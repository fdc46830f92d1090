"""Streaming counts kept current as rows arrive.

Rows may arrive in any order and months late; nothing is dropped as late, so
the queries run without a watermark and keep one state entry per group (for
running counts), per distinct tuple (for de-duplication), or per waiting row
of either side (for the discharge-summary join).  Source offsets, state and
the batch-keyed result table together make a restart neither lose nor
double-count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtally import config
from medtally.plans.inpatient import MATCH_KEYS, final_summaries
from medtally.plans.lab import lab_counts
from medtally.plans.outpatient import visit_counts
from medtally.sources.tables import SourceTables
from medtally.streaming.changelog import BatchChangelog, materialize, run_available

OUTPATIENT_SCHEMA = T.StructType(
    [
        T.StructField("facility_code", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("new_visits", T.LongType()),
        T.StructField("returning_visits", T.LongType()),
        T.StructField("total_visits", T.LongType()),
        T.StructField("rx_visits", T.LongType()),
    ]
)
LAB_SCHEMA = T.StructType(
    [
        T.StructField("facility_code", T.IntegerType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("requests", T.LongType()),
        T.StructField("samples", T.LongType()),
        T.StructField("results", T.LongType()),
    ]
)
ADMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("facility_code", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("admissions", T.LongType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("facility_code", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("discharges", T.LongType()),
        T.StructField("summarised", T.LongType()),
    ]
)


def outpatient_counts(visits: DataFrame) -> DataFrame:
    """Running monthly visit counts per facility (a streaming aggregation)."""
    kept = visits.where(
        (F.col("is_valid") == config.VALID)
        & F.col("visit_type").isNotNull()
        & (F.col("visit_type") != config.EXCLUDED_VISIT_TYPE)
        & F.col("entry_ts").isNotNull()
    ).select("facility_code", F.year("entry_ts").alias("year"), F.month("entry_ts").alias("month"), "reg_flag", "is_confirmed")
    return visit_counts(kept, ["facility_code", "year", "month"]).select(*OUTPATIENT_SCHEMA.names)


def lab_daily(requisitions: DataFrame) -> DataFrame:
    rows = requisitions.where(F.col("requested_ts").isNotNull()).withColumn("request_date", F.to_date("requested_ts"))
    return lab_counts(rows, ["facility_code", "request_date"]).select(*LAB_SCHEMA.names)


def admissions(stays: DataFrame) -> DataFrame:
    """Distinct admission tuples, de-duplicated in state, counted per admission month."""
    tuples = (
        stays.where(F.col("is_valid") == config.VALID)
        .select("dept_code", "admission_no", F.to_date("admit_ts").alias("admit_date"), "facility_code")
        .dropDuplicates(["dept_code", "admission_no", "admit_date", "facility_code"])
    )
    return tuples.groupBy("facility_code", F.year("admit_date").alias("year"), F.month("admit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions")
    )


def run_outpatient_counts(spark: SparkSession, tables: SourceTables, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchChangelog(f"{out}/result")
    writer = outpatient_counts(tables.stream("visits", max_files_per_trigger)).writeStream.outputMode("update").foreachBatch(log)
    run_available(writer, f"{out}/checkpoint")
    return materialize(log.latest(spark, OUTPATIENT_SCHEMA, ["facility_code", "year", "month"]), f"{out}/current")


def run_lab_counts(spark: SparkSession, tables: SourceTables, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchChangelog(f"{out}/result")
    writer = lab_daily(tables.stream("requisitions", max_files_per_trigger)).writeStream.outputMode("update").foreachBatch(log)
    run_available(writer, f"{out}/checkpoint")
    return materialize(log.latest(spark, LAB_SCHEMA, ["facility_code", "request_date"]), f"{out}/current")


def run_admissions(spark: SparkSession, tables: SourceTables, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchChangelog(f"{out}/result")
    writer = admissions(tables.stream("stays", max_files_per_trigger)).writeStream.outputMode("update").foreachBatch(log)
    run_available(writer, f"{out}/checkpoint")
    return materialize(log.latest(spark, ADMISSIONS_SCHEMA, ["facility_code", "year", "month"]), f"{out}/current")


def discharge_tuples(stays: DataFrame) -> DataFrame:
    """Distinct (department, admission, discharge day, facility) of valid discharged stays."""
    return (
        stays.where((F.col("is_valid") == config.VALID) & F.col("discharge_ts").isNotNull())
        .select("dept_code", "admission_no", F.to_date("discharge_ts").alias("discharge_date"), "facility_code")
        .dropDuplicates(["dept_code", "admission_no", "discharge_date", "facility_code"])
    )


def summarised_tuples(stays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct discharge tuples with a matching final summary, whichever side arrives first.

    A stream-stream inner join keeps both sides in state, so a summary entered
    months after the discharge (or before it) still matches; the
    de-duplication after it emits each tuple once however many rows match.
    """
    discharged = stays.where((F.col("is_valid") == config.VALID) & F.col("discharge_ts").isNotNull()).select(
        *MATCH_KEYS, "dept_code", F.to_date("discharge_ts").alias("discharge_date")
    )
    matched = discharged.join(final_summaries(profiles), MATCH_KEYS, "inner")
    return matched.select("dept_code", "admission_no", "discharge_date", "facility_code").dropDuplicates(
        ["dept_code", "admission_no", "discharge_date", "facility_code"]
    )


class _MonthlyTupleCounts:
    """``foreachBatch`` body: count a batch's new tuples per facility and month, keyed by batch id."""

    def __init__(self, log: BatchChangelog, name: str):
        self.log = log
        self.name = name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(
            "facility_code", F.year("discharge_date").alias("year"), F.month("discharge_date").alias("month")
        ).agg(F.count(F.lit(1)).alias(self.name))
        self.log(counted, batch_id)


def run_discharge_summaries(spark: SparkSession, tables: SourceTables, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Two concurrent queries: distinct discharges, and distinct summarised discharges."""
    dis_log, sum_log = BatchChangelog(f"{out}/discharges"), BatchChangelog(f"{out}/summarised")
    stays = tables.stream("stays", max_files_per_trigger)
    profiles = tables.stream("profiles", max_files_per_trigger)
    queries = [
        discharge_tuples(stays).writeStream.outputMode("append").foreachBatch(_MonthlyTupleCounts(dis_log, "discharges"))
        .option("checkpointLocation", f"{out}/checkpoint/discharges").trigger(availableNow=True).start(),
        summarised_tuples(stays, profiles).writeStream.outputMode("append")
        .foreachBatch(_MonthlyTupleCounts(sum_log, "summarised"))
        .option("checkpointLocation", f"{out}/checkpoint/summarised").trigger(availableNow=True).start(),
    ]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    keys = ["facility_code", "year", "month"]
    dis = dis_log.summed(spark, _schema(keys, "discharges"), keys)
    summ = sum_log.summed(spark, _schema(keys, "summarised"), keys)
    current = dis.join(summ, keys, "left").select(
        *keys, "discharges", F.coalesce("summarised", F.lit(0)).cast("long").alias("summarised")
    )
    return materialize(current, f"{out}/current")


def _schema(keys, measure) -> T.StructType:
    return T.StructType([SUMMARY_SCHEMA[k] for k in keys] + [T.StructField(measure, T.LongType())])


# Check query: final monthly visit counts of the live table.
OUTPATIENT_COUNTS_STREAM_SQL = """
SELECT facility_code, CAST(year(entry_ts) AS INTEGER) AS year, CAST(month(entry_ts) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE reg_flag = 1) AS BIGINT) AS new_visits,
       CAST(count(*) FILTER (WHERE reg_flag <> 1) AS BIGINT) AS returning_visits,
       CAST(count(reg_flag) AS BIGINT) AS total_visits,
       CAST(count(*) FILTER (WHERE reg_flag IS NOT NULL AND is_confirmed = 2) AS BIGINT) AS rx_visits
FROM visits
WHERE is_valid = 1 AND visit_type <> 3 AND entry_ts IS NOT NULL
GROUP BY ALL
"""

# Check query: final distinct admissions per admission month.
ADMISSIONS_STREAM_SQL = """
SELECT facility_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS admissions
FROM (SELECT DISTINCT dept_code, admission_no, CAST(admit_ts AS DATE) AS d, facility_code FROM stays WHERE is_valid = 1) t
GROUP BY ALL
"""

# Check query: final distinct discharges and summarised discharges per month.
DISCHARGE_SUMMARY_STREAM_SQL = """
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
SELECT facility_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS discharges, CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS summarised
FROM tuples GROUP BY ALL
"""
