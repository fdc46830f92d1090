"""Command line: run one job and write its result as Parquet.

    spark-submit -m medtally <job> <source_dir> <result_path> [--conf medtally.as_of=...]
    python -m medtally <job> <source_dir> <result_path>

``<job>`` is a function name of :mod:`medtally.jobs`; ``python -m medtally list``
prints them.  Run parameters are read from the Spark configuration.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from medtally import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    )


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "list":
        print("\n".join(job_names()))
        return 0
    if len(argv) != 3 or argv[0] not in job_names():
        print(__doc__, file=sys.stderr)
        return 2
    name, source_dir, result_path = argv
    spark = SparkSession.builder.appName(f"medtally-{name}").getOrCreate()
    getattr(jobs, name)(spark, source_dir).write.mode("overwrite").parquet(result_path)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
