"""Distinct outpatients of any period, from stored daily summaries.

Distinct patients of several days cannot be added up.  So each facility and day gets a
sketch, a summary of a few kB from which the number of distinct patients can be estimated
and which can be merged with others.  Once they are stored, any period is answered
without reading the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtally import config
from medtally.operators.relational import union_live_archive
from medtally.sources.sinks import replace_partitions

#: Sketches of 2^13 cells have a standard error of about 1.2 %.
SKETCH_SIZE = 13


def daily_patients(visits: DataFrame, archive: DataFrame) -> DataFrame:
    """``facility_code``, ``day`` and the ``patients`` sketch of its counted visits."""
    rows = union_live_archive(visits, archive)
    counted = (F.col("is_valid") == config.VALID) & (F.col("visit_type") != config.EXCLUDED_VISIT_TYPE) & F.col("entry_ts").isNotNull()
    return rows.where(counted).groupBy("facility_code", F.to_date("entry_ts").alias("day")).agg(
        F.hll_sketch_agg("patient_id", F.lit(SKETCH_SIZE)).alias("patients")
    )


def store_daily_patients(sketches: DataFrame, path: str) -> DataFrame:
    """Store sketches by month; months that are written again are replaced.  Returns all that is stored."""
    replace_partitions(sketches.withColumn("month", F.date_format("day", "yyyy-MM")).hint("rebalance", "month"), path, ["month"])
    return sketches.sparkSession.read.parquet(path).select(*sketches.columns)


def month_periods(stored: DataFrame) -> DataFrame:
    """Every period from the first day of a month with visits to the last day of the same or a later one."""
    months = stored.agg(F.array_sort(F.collect_set(F.trunc("day", "month"))).alias("months"))
    starts = months.select("months", F.explode("months").alias("first_day"))
    ends = starts.select("first_day", F.explode("months").alias("last")).where("last >= first_day")
    return ends.select("first_day", F.last_day("last").alias("last_day"))


def distinct_patients(stored: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct patients of each facility in each period (``first_day`` to ``last_day``, both included).

    A period is put together from whole months and the days left over at its ends.
    """
    months = stored.groupBy("facility_code", F.trunc("day", "month").alias("start")).agg(F.hll_union_agg("patients").alias("patients"))
    units = months.withColumn("unit", F.lit("month")).unionByName(stored.withColumnRenamed("day", "start").withColumn("unit", F.lit("day")))
    days = periods.where("last_day >= first_day").distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    month = F.trunc("day", "month")
    whole = (month >= F.col("first_day")) & (F.last_day("day") <= F.col("last_day"))
    parts = days.select("first_day", "last_day", F.when(whole, "month").otherwise("day").alias("unit"), F.when(whole, month).otherwise(F.col("day")).alias("start"))
    merged = parts.distinct().join(units, ["unit", "start"]).groupBy("facility_code", "first_day", "last_day").agg(F.hll_union_agg("patients").alias("patients"))
    return merged.select("facility_code", "first_day", "last_day", F.hll_sketch_estimate("patients").cast("double").alias("patients_estimate"))
