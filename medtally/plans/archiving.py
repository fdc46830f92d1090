"""Moving old outpatient visits from the live to the archive table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtally.functions.dates import ts_lit


def archive_old_visits(visits: DataFrame, archive: DataFrame, cutoff, as_of) -> tuple[DataFrame, DataFrame]:
    """The live and the archive table after all visits entered before ``cutoff`` have moved.

    A visit that the archive already holds in every column was moved before; it only
    leaves the live table.  Others arrive as often as they occurred, dated ``as_of``.
    Visits without an entry time stay live, and archived rows are never changed.
    """
    old = F.col("entry_ts") < ts_lit(cutoff)
    held = archive.where(old).select(*[F.col(c).alias(f"held_{c}") for c in visits.columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in visits.columns])
    moved = visits.where(old).join(held, same, "left_anti").withColumn("archived_ts", ts_lit(as_of))
    return visits.where(~old | F.col("entry_ts").isNull()), archive.unionByName(moved)


# Check query: every row of both tables after the move.
ARCHIVE_OLD_VISITS_SQL = """
WITH moved AS (
  SELECT v.*, {as_of} AS archived_ts FROM visits v
  WHERE v.entry_ts < {cutoff} AND NOT EXISTS (
    SELECT 1 FROM visits_archive a
    WHERE (a.patient_id, a.episode_code, a.visit_no, a.facility_code, a.dept_code, a.entry_ts)
        = (v.patient_id, v.episode_code, v.visit_no, v.facility_code, v.dept_code, v.entry_ts)
      AND a.visit_type IS NOT DISTINCT FROM v.visit_type AND a.reg_flag IS NOT DISTINCT FROM v.reg_flag
      AND a.is_confirmed IS NOT DISTINCT FROM v.is_confirmed AND a.is_valid IS NOT DISTINCT FROM v.is_valid
      AND a.remarks IS NOT DISTINCT FROM v.remarks
  )
)
SELECT 'visits' AS table_name, *, CAST(NULL AS TIMESTAMP) AS archived_ts FROM visits
WHERE entry_ts >= {cutoff} OR entry_ts IS NULL
UNION ALL BY NAME SELECT 'visits_archive' AS table_name, * FROM visits_archive
UNION ALL BY NAME SELECT 'visits_archive' AS table_name, * FROM moved
"""
