"""Plan checks: filters reach the scan, dimensions broadcast, no Python in report plans."""

import io
from contextlib import redirect_stdout
from datetime import datetime

from medtally.plans import inpatient, lab, outpatient, quality

AS_OF = datetime(2024, 3, 15)


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_outpatient_plan(tables):
    text = plan_text(outpatient.outpatient_monthly(tables["visits"], tables["visits_archive"], tables["facilities"], AS_OF))
    assert text.count("GreaterThanOrEqual(entry_ts,2024-02-01T00:00)") == 2
    assert text.count("LessThan(entry_ts,2024-02-29T00:00)") == 2
    assert "BroadcastHashJoin" in text
    assert "remarks" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "Python" not in text


def test_lab_and_inpatient_plans(tables):
    lab_text = plan_text(lab.lab_monthly(tables["requisitions"], tables["facilities"], AS_OF))
    assert "GreaterThanOrEqual(requested_ts,2024-02-01T00:00)" in lab_text and "LessThan(requested_ts,2024-03-01T00:00)" in lab_text
    inp_text = plan_text(inpatient.inpatient_monthly(tables["stays"], tables["profiles"], tables["facilities"], AS_OF))
    reads = [line for line in inp_text.split("\n") if line.startswith("ReadSchema")]
    assert sum("discharge_ts" in line for line in reads) == 1  # all figures come from one scan of the stays
    assert "Python" not in lab_text + inp_text


def test_quality_checks_shuffle_once(tables):
    text = plan_text(quality.visits_repeated_rows(tables["visits"], tables["visits_archive"]))
    assert text.count("+- Exchange") == 1
    assert "partial_count" in text


def test_month_layout_prunes_partitions(spark, tables):
    import tempfile

    from helpers import bag
    from medtally.sources.tables import SourceTables, write_by_month

    root = tempfile.mkdtemp(prefix="medtally-layout-")
    for name in ("visits", "visits_archive"):
        write_by_month(tables[name], f"{root}/{name}.parquet")
    tables["facilities"].write.parquet(f"{root}/facilities.parquet")
    laid = SourceTables(spark, root)
    report = outpatient.outpatient_monthly(laid["visits"], laid["visits_archive"], laid["facilities"], AS_OF)
    assert "PartitionFilters: [isnotnull(entry_ts_month" in plan_text(report)
    plain = outpatient.outpatient_monthly(tables["visits"], tables["visits_archive"], tables["facilities"], AS_OF)
    assert bag(report) == bag(plain)


def test_window_counts_push_the_window_into_the_scan(tables):
    from medtally.plans import sync

    sources = {n: tables[n] for n in ("patients", "stays")}
    text = plan_text(sync.recent_row_counts(tables["sync_catalog"], sources, datetime(2024, 3, 15), "10 minutes"))
    assert text.count("GreaterThanOrEqual(entry_ts,2024-03-14T23:50)") == 2


def test_catalog_tables_feed_the_same_reports(spark, tables):
    from helpers import bag
    from medtally.sources.tables import CatalogTables

    for name in ("visits", "visits_archive", "facilities"):
        tables[name].createOrReplaceTempView(name)
    cat = CatalogTables(spark)
    assert cat.exists("visits") and not cat.exists("no_such_table")
    via_catalog = outpatient.outpatient_monthly(cat["visits"], cat["visits_archive"], cat["facilities"], AS_OF)
    direct = outpatient.outpatient_monthly(tables["visits"], tables["visits_archive"], tables["facilities"], AS_OF)
    assert bag(via_catalog) == bag(direct)


def test_backfill_reads_only_the_needed_months(spark, tables):
    from datetime import date

    from medtally.plans import snapshot

    text = plan_text(snapshot.facility_snapshot_backfill(spark, tables, date(2024, 2, 20), date(2024, 4, 5)))
    assert "GreaterThanOrEqual(entry_ts,2024-01-01T00:00)" in text and "LessThan(entry_ts,2024-04-01T00:00)" in text
    assert "GreaterThanOrEqual(requested_ts,2024-01-01T00:00)" in text
    assert "BroadcastExchange" in text and "Python" not in text
