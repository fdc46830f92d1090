"""Streams: final results equal the batch jobs, across restarts and replayed batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import bag
from medtally.plans import inpatient, lab, outpatient
from medtally.sources.tables import SourceTables
from medtally.streaming import counts, sync as stream_sync


def _write(df, path, parts=3):
    df.repartition(parts).write.mode("append").parquet(path)


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="medtally-stream-")
    return root, SourceTables(spark, root)


def _drop_last_commit(checkpoint: str) -> None:
    """Forget that the last batch committed, as after a crash between sink write and commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_outpatient_stream_restart_and_replay(spark, tables, landing):
    root, src = landing
    visits = tables["visits"]
    first, second = visits.where(F.col("patient_id") % 2 == 0), visits.where(F.col("patient_id") % 2 == 1)
    _write(first, f"{root}/visits.parquet")
    out = tempfile.mkdtemp(prefix="medtally-stream-out-")
    counts.run_outpatient_counts(spark, src, out, max_files_per_trigger=1)
    _write(second, f"{root}/visits.parquet")
    counts.run_outpatient_counts(spark, src, out, max_files_per_trigger=1)
    _drop_last_commit(f"{out}/checkpoint")
    result = counts.run_outpatient_counts(spark, src, out, max_files_per_trigger=1)
    kept = visits.where(
        (F.col("is_valid") == 1) & (F.col("visit_type") != 3) & F.col("entry_ts").isNotNull()
    ).withColumn("year", F.year("entry_ts")).withColumn("month", F.month("entry_ts"))
    want = outpatient.visit_counts(kept, ["facility_code", "year", "month"]).select(*result.columns)
    assert bag(result) == bag(want)


def test_lab_stream_equals_daily_counts(spark, tables, landing):
    root, src = landing
    reqs = tables["requisitions"]
    _write(reqs.where(F.col("test_code") % 2 == 0), f"{root}/requisitions.parquet")
    out = tempfile.mkdtemp(prefix="medtally-stream-out-")
    counts.run_lab_counts(spark, src, out, max_files_per_trigger=2)
    _write(reqs.where(F.col("test_code") % 2 == 1), f"{root}/requisitions.parquet")
    result = counts.run_lab_counts(spark, src, out, max_files_per_trigger=2)
    assert bag(result) == bag(lab.lab_daily_counts(reqs).select(*result.columns))


def test_admissions_stream_ignores_late_repeats(spark, tables, landing):
    root, src = landing
    stays = tables["stays"]
    _write(stays, f"{root}/stays.parquet")
    out = tempfile.mkdtemp(prefix="medtally-stream-out-")
    counts.run_admissions(spark, src, out)
    # The same rows arrive again much later: nothing may change.
    _write(stays.limit(200), f"{root}/stays.parquet", parts=1)
    result = counts.run_admissions(spark, src, out)
    valid = stays.where(F.col("is_valid") == 1)
    tuples = valid.select("dept_code", "admission_no", F.to_date("admit_ts").alias("d"), "facility_code").distinct()
    want = tuples.groupBy("facility_code", F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions")
    )
    assert bag(result) == bag(want)


def test_discharge_summary_stream_either_side_first(spark, tables, landing):
    root, src = landing
    stays, profiles = tables["stays"], tables["profiles"]
    _write(stays.where(F.col("facility_code") % 2 == 0), f"{root}/stays.parquet")
    _write(profiles.where(F.col("facility_code") % 2 == 1), f"{root}/profiles.parquet")
    out = tempfile.mkdtemp(prefix="medtally-stream-out-")
    counts.run_discharge_summaries(spark, src, out, max_files_per_trigger=1)
    _write(stays.where(F.col("facility_code") % 2 == 1), f"{root}/stays.parquet")
    _write(profiles.where(F.col("facility_code") % 2 == 0), f"{root}/profiles.parquet")
    counts.run_discharge_summaries(spark, src, out, max_files_per_trigger=1)
    _drop_last_commit(f"{out}/checkpoint/summarised")
    result = counts.run_discharge_summaries(spark, src, out, max_files_per_trigger=1)
    compliance = inpatient.summary_compliance_by_department(stays, profiles)
    want = compliance.groupBy("facility_code", "year", "month").agg(
        F.sum("discharges").cast("long").alias("discharges"), F.sum("summarised").cast("long").alias("summarised")
    )
    # Per department sums equal per facility distinct tuples, since the tuple holds the department.
    assert bag(result.select(*want.columns)) == bag(want)


def test_catalog_stream_delivers_each_row_once(spark, tables, landing):
    root, src = landing
    _write(tables["sync_catalog"], f"{root}/sync_catalog.parquet", parts=1)
    patients = tables["patients"]
    _write(patients.where(F.col("facility_code") % 2 == 0), f"{root}/patients.parquet")
    out = tempfile.mkdtemp(prefix="medtally-stream-out-")
    stream_sync.run_catalog_sync_stream(spark, src, out, names=("patients",), max_files_per_trigger=1)
    _write(patients.where(F.col("facility_code") % 2 == 1), f"{root}/patients.parquet")
    stream_sync.run_catalog_sync_stream(spark, src, out, names=("patients",), max_files_per_trigger=1)
    _drop_last_commit(f"{out}/checkpoints/patients")
    result = stream_sync.run_catalog_sync_stream(spark, src, out, names=("patients",), max_files_per_trigger=1)
    n = patients.count()
    assert {(r.target, r.table_name, r.rows_delivered) for r in result.collect()} == {
        ("target_a", "patients", n),
        ("target_b", "patients", n),
    }
    a = spark.read.parquet(f"{out}/targets/target_a/patients").drop("batch_id")
    assert a.exceptAll(patients.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in patients.dtypes])).count() == 0


def test_catalog_stream_recovers_after_a_failing_target(spark, tables, landing):
    root, src = landing
    _write(tables["sync_catalog"], f"{root}/sync_catalog.parquet", parts=1)
    patients = tables["patients"]
    _write(patients, f"{root}/patients.parquet")
    out = tempfile.mkdtemp(prefix="medtally-stream-out-")
    os.makedirs(f"{out}/targets/target_a")
    with open(f"{out}/targets/target_a/patients", "w") as fh:
        fh.write("a file where the target folder should be\n")
    with pytest.raises(Exception):
        stream_sync.run_catalog_sync_stream(spark, src, out, names=("patients",), max_files_per_trigger=1)
    os.remove(f"{out}/targets/target_a/patients")
    result = stream_sync.run_catalog_sync_stream(spark, src, out, names=("patients",), max_files_per_trigger=1)
    n = patients.count()
    assert {(r.target, r.rows_delivered) for r in result.collect()} == {("target_a", n), ("target_b", n)}
