"""Admissions as a whole: their lab tests, and counts that are safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtally import config
from medtally.plans.inpatient import valid_stays
from medtally.sources.staging import parquet_stage_write

ADMISSION = ["facility_code", "admission_no", "patient_id"]
#: Admissions and lab requests are matched within periods of this many days.
MATCH_DAYS = 30
#: Columns by which admissions are grouped for publication, from the finest level to the coarsest.
PUBLICATION_LEVELS = [
    ["facility_code", "year", "month", "gender", "birth_decade"],
    ["facility_code", "year", "gender", "birth_decade"],
    ["facility_code", "year", "gender"],
    ["facility_code", "year"],
    ["year"],
]


def admissions(stays: DataFrame) -> DataFrame:
    """``started`` and ``ended`` (null while open) of each numbered admission, over all its departments."""
    ended = F.when(F.count("discharge_ts") == F.count("*"), F.max("discharge_ts"))
    rows = valid_stays(stays).where("admission_no IS NOT NULL")
    return rows.groupBy(*ADMISSION).agg(F.min("admit_ts").alias("started"), ended.alias("ended"))


def lab_requests_by_stay(stays: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Lab tests requested during each admission, and those without a result at discharge.

    A test belongs to the patient's admission that was open when it was requested; of
    several, to the one that started last.  Exact repeats count once.  Admissions are
    matched with tests of the same patient and the same stretch of days only, so a patient
    with very many of both does not meet all of them at once.
    """
    stretch = lambda ts: F.floor(F.unix_date(F.to_date(ts)) / MATCH_DAYS)
    every = admissions(stays).where("ended IS NULL OR ended >= started")
    tests = requisitions.where(F.col("is_valid") == config.VALID).distinct()
    latest = requisitions.agg(F.max("requested_ts")).first()[0]
    until = F.greatest("started", F.coalesce("ended", F.lit(latest).cast("timestamp_ntz"), "started"))
    spans = every.select(*ADMISSION, "started", "ended", F.explode(F.sequence(stretch("started"), stretch(until))).alias("stretch"))
    spans = spans.withColumnRenamed("facility_code", "at_facility").withColumnRenamed("admission_no", "at_admission")
    columns = [c for c in tests.columns if c not in ("patient_id", "admission_no")]
    open_then = (F.col("requested_ts") >= F.col("started")) & (F.col("ended").isNull() | (F.col("requested_ts") < F.col("ended")))
    met = tests.withColumn("stretch", stretch("requested_ts")).join(spans, ["patient_id", "stretch"]).where(open_then)
    choice = F.max_by(F.struct("at_facility", "at_admission", "ended"), F.struct("started", -F.col("at_facility"), -F.col("at_admission")))
    chosen = met.groupBy("patient_id", *columns).agg(choice.alias("stay"))
    pending = F.col("stay.ended").isNotNull() & (F.col("validated_ts").isNull() | (F.col("validated_ts") > F.col("stay.ended")))
    counts = chosen.groupBy(F.col("stay.at_facility").alias("facility_code"), F.col("stay.at_admission").alias("admission_no"), "patient_id").agg(
        F.count("*").alias("tests"), F.count_if(pending).alias("pending")
    )
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return every.join(counts, ADMISSION, "left").select(
        *ADMISSION, zero("tests").alias("tests"), F.when(F.col("ended").isNotNull(), zero("pending")).alias("pending_at_discharge")
    )


def admissions_for_publication(stays: DataFrame, patients: DataFrame, staging: str, k: int = 10) -> tuple[DataFrame, int]:
    """Admission counts in groups of at least ``k`` patients, and the number of admissions withheld.

    Admissions are published at the finest level at which their group is large enough;
    those of small groups go on to the next level together.
    """
    gender = F.upper(F.trim("gender"))
    people = patients.select(
        "patient_id", F.when(gender != "", gender).alias("gender"), (F.floor(F.year("birth_date") / 10) * 10).cast("int").alias("birth_decade")
    )
    dated = admissions(stays).select(*ADMISSION, F.year("started").alias("year"), F.month("started").alias("month"))
    left = parquet_stage_write(dated.join(people, "patient_id", "left"), f"{staging}/level-0")
    columns = PUBLICATION_LEVELS[0]
    published = []
    for level, by in enumerate(PUBLICATION_LEVELS, 1):
        groups = left.groupBy(*by).agg(F.count("*").alias("admissions"), F.count_distinct("patient_id").alias("patients"))
        groups = parquet_stage_write(groups, f"{staging}/groups-{level}")
        absent = [F.lit(None).cast(left.schema[c].dataType).alias(c) if c not in by else F.col(c) for c in columns]
        published.append(groups.where(F.col("patients") >= k).select(F.lit(level).alias("level"), *absent, "admissions", "patients"))
        small = groups.where(F.col("patients") < k).select(*[F.col(c).alias(f"__{c}") for c in by])
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
        left = parquet_stage_write(left.join(small, same, "left_semi"), f"{staging}/level-{level}")
    every = published[0]
    for part in published[1:]:
        every = every.unionByName(part)
    return every, left.count()


# Check query: every test looks for the admission that was open, the last one to start first.
LAB_REQUESTS_BY_STAY_SQL = """
WITH adm AS (
  SELECT facility_code, admission_no, patient_id, min(admit_ts) AS s,
         CASE WHEN count(*) = count(discharge_ts) THEN max(discharge_ts) END AS e
  FROM stays WHERE is_valid = 1 AND admission_no IS NOT NULL GROUP BY ALL HAVING e IS NULL OR e >= s
), labs AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM requisitions WHERE is_valid = 1)),
met AS (
  SELECT l.id, l.validated_ts, a.*,
         row_number() OVER (PARTITION BY l.id ORDER BY a.s DESC, a.facility_code, a.admission_no) AS place
  FROM labs l JOIN adm a ON a.patient_id = l.patient_id AND l.requested_ts >= a.s AND (a.e IS NULL OR l.requested_ts < a.e)
)
SELECT a.facility_code, a.admission_no, a.patient_id, count(m.id) AS tests,
       CASE WHEN a.e IS NOT NULL THEN count(m.id) FILTER (WHERE m.validated_ts IS NULL OR m.validated_ts > a.e) END AS pending_at_discharge
FROM adm a LEFT JOIN met m ON m.place = 1 AND m.facility_code = a.facility_code AND m.admission_no = a.admission_no AND m.patient_id = a.patient_id
GROUP BY a.facility_code, a.admission_no, a.patient_id, a.e
"""
