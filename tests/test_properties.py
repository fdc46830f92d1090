"""Randomized checks of the monthly reports against plain-Python counting."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import rows
from medtally.plans import inpatient, outpatient

AS_OF = datetime(2024, 3, 15)
LO, HI = datetime(2024, 2, 1), datetime(2024, 2, 29)

moments = st.builds(lambda d, m: datetime(2024, 1, 25) + timedelta(days=d, minutes=m), st.integers(0, 40), st.integers(0, 1439))
def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


def visit_rows():
    return st.lists(
        st.fixed_dictionaries(
            {
                "facility_code": st.sampled_from([1, 2, 3]),
                "entry_ts": st.one_of(st.none(), moments),
                "is_valid": st.sampled_from([0, 1, 1]),
                "visit_type": maybe([1, 2, 3]),
                "reg_flag": maybe([1, 2]),
                "is_confirmed": maybe([1, 2]),
            }
        ),
        max_size=25,
    )


def expected_visits(records):
    out = defaultdict(lambda: [0, 0, 0])
    for r in records:
        if r["is_valid"] != 1 or r["visit_type"] in (None, 3) or r["entry_ts"] is None:
            continue
        if not (LO <= r["entry_ts"] < HI) or r["facility_code"] == 3:
            continue
        c = out[r["facility_code"]]
        if r["reg_flag"] == 1:
            c[0] += 1
        elif r["reg_flag"] is not None:
            c[1] += 1
        if r["reg_flag"] is not None and r["is_confirmed"] == 2:
            c[2] += 1
    return {k: (n, o, n + o, rx) for k, (n, o, rx) in out.items()}


@settings(max_examples=12, deadline=None)
@given(live=visit_rows(), archive=visit_rows())
def test_outpatient_monthly_counts(spark, tables, live, archive):
    base = {"patient_id": 1, "episode_code": 1, "visit_no": 1, "dept_code": 1}
    lv = rows(spark, tables["visits"].schema, [{**base, **r} for r in live])
    av = rows(spark, tables["visits_archive"].schema, [{**base, **r} for r in archive])
    facilities = spark.createDataFrame([(1, "A", None, 1), (2, "B", None, 0)], tables["facilities"].schema)
    got = {
        r.facility_code: (r.new_visits, r.returning_visits, r.total_visits, r.rx_visits)
        for r in outpatient.outpatient_monthly(lv, av, facilities, AS_OF).collect()
    }
    assert got == expected_visits(live + archive)


def stay_rows():
    return st.lists(
        st.fixed_dictionaries(
            {
                "facility_code": st.sampled_from([1, 2]),
                "admission_no": maybe([10, 11, 12]),
                "patient_id": st.sampled_from([1, 2]),
                "dept_code": st.sampled_from([5, 6]),
                "admit_ts": moments,
                "discharge_ts": st.one_of(st.none(), moments),
                "entry_ts": moments,
                "is_valid": st.sampled_from([0, 1, 1]),
            }
        ),
        max_size=25,
    )


@settings(max_examples=12, deadline=None)
@given(
    stays=stay_rows(),
    docs=st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2]), maybe([10, 11, 12])), max_size=6),
)
def test_inpatient_parts(spark, tables, stays, docs):
    sdf = rows(spark, tables["stays"].schema, [{**r, "ward_code": 1} for r in stays])
    profiles = rows(
        spark,
        tables["profiles"].schema,
        [
            {"profile_id": i, "facility_code": f, "patient_id": p, "admission_no": a, "profile_type": 16,
             "profile_status": 2, "entry_ts": AS_OF, "is_valid": 1}
            for i, (f, p, a) in enumerate(docs)
        ],
    )
    kept = [r for r in stays if r["is_valid"] == 1 and LO <= r["entry_ts"] < HI]
    adm = Counter()
    for f, dept, a, day in {(r["facility_code"], r["dept_code"], r["admission_no"], r["admit_ts"].date()) for r in kept}:
        adm[(f, day.year, day.month)] += 1
    dis = Counter()
    for r in kept:
        if r["discharge_ts"] is not None:
            key = (r["facility_code"], r["discharge_ts"].year, r["discharge_ts"].month)
            dis[key] += 1 if r["admission_no"] is not None else 0
    docset = {(f, p, a) for f, p, a in docs if a is not None}
    matched = {
        (r["facility_code"], r["dept_code"], r["admission_no"], r["discharge_ts"].date())
        for r in kept
        if r["discharge_ts"] is not None and (r["facility_code"], r["patient_id"], r["admission_no"]) in docset
    }
    summ = Counter((f, d.year, d.month) for f, _, _, d in matched)
    got_adm = {(r.facility_code, r.year, r.month): r.admissions for r in inpatient.admissions_monthly(sdf, AS_OF).collect()}
    got_dis = {(r.facility_code, r.year, r.month): r.discharges for r in inpatient.discharges_monthly(sdf, AS_OF).collect()}
    got_sum = {
        (r.facility_code, r.year, r.month): r.summaries
        for r in inpatient.discharge_summaries_monthly(sdf, profiles, AS_OF).collect()
    }
    assert got_adm == dict(adm)
    assert got_dis == dict(dis)
    assert got_sum == dict(summ)
