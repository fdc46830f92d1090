"""Moving old visits to the archive."""

from datetime import datetime

from conftest import assert_same_rows
from helpers import bag, rows
from medtally import jobs
from medtally.functions.sqltext import render_sql
from medtally.plans.archiving import ARCHIVE_OLD_VISITS_SQL, archive_old_visits

CUTOFF, AS_OF = datetime(2024, 1, 1), datetime(2024, 3, 15)


def test_job_writes_both_tables(spark, sf_dir, duck):
    assert assert_same_rows(jobs.archive_old_visits(spark, sf_dir), duck, render_sql(ARCHIVE_OLD_VISITS_SQL, cutoff=CUTOFF, as_of=AS_OF))


def test_each_visit_ends_in_one_table(spark, tables):
    visit = lambda number, when, **more: {"patient_id": 1, "visit_no": number, "entry_ts": when, **more}
    old, new = datetime(2023, 5, 1), CUTOFF
    live = rows(spark, tables["visits"].schema, [
        visit(1, old), visit(1, old), visit(2, old, remarks="a"), visit(3, old, remarks="A"), visit(4, new), visit(5, None),
    ])
    archive = rows(spark, tables["visits_archive"].schema, [visit(2, old, remarks="a", archived_ts=old), visit(3, old, remarks="a", archived_ts=old)])
    kept, moved = archive_old_visits(live, archive, CUTOFF, AS_OF)
    assert sorted(r.visit_no for r in kept.collect()) == [4, 5]
    found = bag(moved.select("visit_no", "remarks", "archived_ts"))
    assert found == {(2, "a", old): 1, (3, "a", old): 1, (1, None, AS_OF): 2, (3, "A", AS_OF): 1}
    again = archive_old_visits(kept, moved, CUTOFF, datetime(2025, 1, 1))
    assert bag(again[0]) == bag(kept) and bag(again[1]) == bag(moved)
