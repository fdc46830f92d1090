"""How the monthly lab figures grew day by day."""

import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows
from helpers import bag
from medtally.plans import lab


def test_revisions_equal_their_definition_and_days_may_be_repeated(tables, duck, spark):
    path = tempfile.mkdtemp(prefix="medtally-test-") + "/history"
    rows, facilities = tables["requisitions"], tables["facilities"]
    early = lab.lab_changes(rows, facilities).where("change_day < DATE '2024-03-01'")
    lab.store_revisions(early, path)
    for day in ("2024-03-01", "2024-03-02", "2024-03-02"):
        after = lab.store_revisions(lab.lab_changes(rows, facilities, day), path)
    upto = f"SELECT * FROM ({lab.LAB_REPORT_REVISIONS_SQL}) WHERE change_day <= DATE '2024-03-02'"
    assert assert_same_rows(after, duck, upto) > 100
    full = lab.store_revisions(lab.lab_changes(rows, facilities), path)
    assert_same_rows(full, duck, lab.LAB_REPORT_REVISIONS_SQL)
    last = full.groupBy("facility_code", "year", "month").agg(*[F.max(f).alias(f) for f in lab.LAB_MEASURES])
    history = lab.lab_monthly_history(rows, facilities).select(*last.columns)
    assert bag(last) == bag(history)
    assert lab.store_revisions(lab.lab_changes(rows.limit(0), facilities), path).count() == full.count()
