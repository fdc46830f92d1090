"""Column helpers and the whole-table update."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from helpers import d, rows
from medtally.functions import dates, values



def test_report_windows():
    assert dates.report_window("2024-03-15 00:00:00") == (datetime(2024, 2, 1), datetime(2024, 2, 29))
    assert dates.report_window("2024-01-01 08:00:00", include_last_day=True) == (datetime(2023, 12, 1), datetime(2024, 1, 1))
    assert dates.trailing_window("2024-03-15 00:00:00", "10 minutes")[0] == datetime(2024, 3, 14, 23, 50)
    assert dates.as_interval("1 day") == timedelta(days=1)


def test_rounded_percent_against_exact_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(7)
    pairs = [(rng.randint(0, d), d) for d in (rng.randint(1, 10**12) for _ in range(300))]
    pairs += [(n, d) for d in range(1, 41) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", values.rounded_percent("n", "d").alias("p")).collect()}
    for n, d_ in pairs:
        x = Fraction(n, d_) * 100
        want = int(x + Fraction(1, 2))  # half away from zero for non-negative values
        assert got[(n, d_)] == want, (n, d_)


def test_command_line_lists_every_job(capsys):
    from medtally import __main__ as cli

    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "facility_snapshot" in names and "catalog_sync_stream" in names
    assert cli.main(["no_such_job", "a", "b"]) == 2


def test_command_line_runs_a_job(spark):
    import os
    import tempfile

    from medtally import __main__ as cli

    out = tempfile.mkdtemp(prefix="medtally-cli-") + "/result"
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["lab_monthly", source, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["facility_code", "facility_name", "requests", "samples", "results"]
    assert written.count() > 0
