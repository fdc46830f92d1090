"""Run logs and run monitoring built from scheduler task outcomes.

Each scheduler outcome row becomes at most one log row; repeated outcome rows
give repeated log rows, exactly as an append-only log would hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtally.functions.values import count_when, run_message

SUCCESS = "success"
FAILED = "failed"


def run_success_log(outcomes: DataFrame) -> DataFrame:
    """Success log rows: job, run time, message and facility labels."""
    return outcomes.where(F.col("state") == SUCCESS).select(
        F.col("dag_id").alias("job"),
        "run_ts",
        run_message("task_id", "dag_id", "run_ts").alias("message"),
        F.col("facility_code").cast("int").alias("facility_code"),
        "facility_name",
    )


def run_failure_log(outcomes: DataFrame) -> DataFrame:
    """Failure log rows; ``retry_count`` is the number of retries actually made."""
    return outcomes.where(F.col("state") == FAILED).select(
        F.col("task_id").alias("task"),
        F.col("dag_id").alias("job"),
        "run_ts",
        F.col("error_message").alias("error"),
        (F.col("try_number") - 1).cast("int").alias("retry_count"),
        F.col("facility_code").cast("int").alias("facility_code"),
        "facility_name",
    )


def failed_task_summary(outcomes: DataFrame) -> DataFrame:
    """Outcome counts and last failure per job and task."""
    failed = F.col("state") == FAILED
    return outcomes.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        count_when(F.col("state") == SUCCESS).alias("success"),
        count_when(failed).alias("failed"),
        count_when(F.col("state") == "up_for_retry").alias("up_for_retry"),
        count_when(F.col("state") == "skipped").alias("skipped"),
        F.max(F.when(failed, F.col("run_ts"))).alias("last_failed_ts"),
        F.count_distinct(F.when(failed, F.col("facility_code"))).alias("failed_facilities"),
    )


def run_outcome_daily(outcomes: DataFrame) -> DataFrame:
    """Daily success, failure and other counts per job."""
    return outcomes.groupBy("dag_id", F.to_date("run_ts").alias("run_date")).agg(
        count_when(F.col("state") == SUCCESS).alias("succeeded"),
        count_when(F.col("state") == FAILED).alias("failed"),
        count_when(~F.col("state").isin(SUCCESS, FAILED)).alias("other"),
    )


# Check query: success log rows.
RUN_SUCCESS_LOG_SQL = """
SELECT dag_id AS job, run_ts,
       'Task ' || task_id || ' in DAG ' || dag_id || ' succeeded on ' || strftime(run_ts, '%Y-%m-%d %H:%M:%S') || '.' AS message,
       CAST(facility_code AS INTEGER) AS facility_code, facility_name
FROM task_runs WHERE state = 'success'
"""

# Check query: failure log rows.
RUN_FAILURE_LOG_SQL = """
SELECT task_id AS task, dag_id AS job, run_ts, error_message AS error,
       CAST(try_number - 1 AS INTEGER) AS retry_count,
       CAST(facility_code AS INTEGER) AS facility_code, facility_name
FROM task_runs WHERE state = 'failed'
"""

# Check query: outcome counts per job and task.
FAILED_TASK_SUMMARY_SQL = """
SELECT dag_id, task_id, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE state = 'success') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE state = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE state = 'up_for_retry') AS BIGINT) AS up_for_retry,
       CAST(count(*) FILTER (WHERE state = 'skipped') AS BIGINT) AS skipped,
       max(run_ts) FILTER (WHERE state = 'failed') AS last_failed_ts,
       CAST(count(DISTINCT facility_code) FILTER (WHERE state = 'failed') AS BIGINT) AS failed_facilities
FROM task_runs GROUP BY ALL
"""

# Check query: daily outcome counts per job.
RUN_OUTCOME_DAILY_SQL = """
SELECT dag_id, CAST(run_ts AS DATE) AS run_date,
       CAST(count(*) FILTER (WHERE state = 'success') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE state = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE state NOT IN ('success', 'failed')) AS BIGINT) AS other
FROM task_runs GROUP BY ALL
"""
