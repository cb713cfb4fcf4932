import math
from datetime import datetime, timedelta, timezone

import pytest

from bramble.operators import bayes
from fixtures import INCIDENT_ROWS, incidents_df

# Per category: n, n_d, n_w and the expected scores for NORTHERN / Monday, V = 17.
EXPECTED = {
    "THEFT": (6, 4, 3, 0.166666667, 9.722222222, 0.018903592),
    "ASSAULT": (3, 1, 2, 0.055555556, 11.5, 0.00375),
    "ARSON": (1, 1, 1, 0.083333333, 68.333333333, 0.001028807),
    "FRAUD": (1, 1, 1, 0.083333333, 68.333333333, 0.001028807),
    "GAMBLING": (1, 0, 1, 0.0, 0.0, 0.000514403),
}


def test_counts_and_priors(spark):
    df = incidents_df(spark)
    joined = {r.category: r for r in bayes.joined_counts(df, "NORTHERN", "Monday").collect()}
    for cat, (n, nd, nw, *_rest) in EXPECTED.items():
        assert (joined[cat].n, joined[cat].n_district, joined[cat].n_day) == (n, nd, nw)
    priors = bayes.class_priors(df).collect()
    assert math.isclose(sum(r.prior for r in priors), 1.0)
    assert {r.total for r in priors} == {12}


def test_both_formulas(spark):
    df = incidents_df(spark)
    scored = {r.category: r for r in bayes.scores(df, "NORTHERN", "Monday", alpha=1.0, vocabulary=17).collect()}
    zero = {r.category: r for r in bayes.scores(df, "NORTHERN", "Monday", alpha=0.0, vocabulary=17).collect()}
    for cat, (*_c, at_zero, reference, laplace) in EXPECTED.items():
        assert scored[cat].score_reference == pytest.approx(reference, abs=1e-8)
        assert scored[cat].score_laplace == pytest.approx(laplace, abs=1e-8)
        assert zero[cat].score_reference == pytest.approx(at_zero, abs=1e-8)
        assert zero[cat].score_laplace == pytest.approx(at_zero, abs=1e-8)


def test_top3_keeps_ties_and_orders_by_name(spark):
    df = incidents_df(spark)
    ref = [r.category for r in bayes.predict_top(df, "NORTHERN", "Monday", 1.0, 17, "reference").collect()]
    lap = [r.category for r in bayes.predict_top(df, "NORTHERN", "Monday", 1.0, 17, "laplace").collect()]
    assert ref == ["ARSON", "FRAUD", "ASSAULT"]
    assert lap == ["THEFT", "ASSAULT", "ARSON"]


def test_matching_is_exact_and_nulls_never_match(spark):
    rows = INCIDENT_ROWS + [(13, "THEFT", None, "Northern", 0.0, 0.0), (14, "THEFT", "monday", " NORTHERN", 0.0, 0.0)]
    got = {(r.feature, r.category): r.cnt
           for r in bayes.conditional_counts(incidents_df(spark, rows), "NORTHERN", "Monday").collect()}
    assert got[("PdDistrict", "THEFT")] == 4
    assert got[("DayOfWeek", "THEFT")] == 3
    assert ("PdDistrict", "GAMBLING") not in got


def test_count_model_law(spark):
    rows = INCIDENT_ROWS + [(13, "THEFT", None, None, 0.0, 0.0)]
    model = bayes.count_model(incidents_df(spark, rows)).collect()
    n = {r.category: r.cnt for r in model if r.feature == "*"}
    assert n["THEFT"] == 7
    for feature in ("PdDistrict", "DayOfWeek"):
        per = {}
        for r in model:
            if r.feature == feature:
                per[r.category] = per.get(r.category, 0) + r.cnt
        assert per["THEFT"] + 1 == n["THEFT"]
        assert all(per[c] == n[c] for c in n if c != "THEFT")


def test_all_cells_match_single_queries(spark):
    df = incidents_df(spark)
    districts = spark.createDataFrame([(1, "NORTHERN", "s", 1.0), (2, "CENTRAL", "s", 1.0)],
                                      "district_id int, PdDistrict string, station string, area_km2 double")
    cells = bayes.top_for_all_cells(df, districts).collect()
    assert len(cells) == 2 * 7 * 3
    for district in ("NORTHERN", "CENTRAL"):
        for day in ("Monday", "Sunday"):
            single = [(r.category, r.score) for r in bayes.predict_top(df, district, day).collect()]
            table = sorted((r.position, r.category, r.score) for r in cells
                           if r.PdDistrict == district and r.DayOfWeek == day)
            assert [c for _, c, _ in table] == [c for c, _ in single]
            assert [s for _, _, s in table] == pytest.approx([s for _, s in single])


def test_holdout_hit_rate(spark):
    from bramble.sources.tables import INCIDENTS_SCHEMA

    early = datetime(2024, 6, 1, tzinfo=timezone.utc)
    late = early + timedelta(days=400)
    rows = [(i, i, early, cat, None, day, dist, None, None, x, y, early) for i, cat, day, dist, x, y in INCIDENT_ROWS]
    rows += [(100, 100, late, "THEFT", None, "Monday", "NORTHERN", None, None, 0.0, 0.0, late),
             (101, 101, late, "GAMBLING", None, "Monday", "NORTHERN", None, None, 0.0, 0.0, late),
             (102, 102, late, "NEW", None, "Monday", "NORTHERN", None, None, 0.0, 0.0, late),
             (103, 103, late, "THEFT", None, None, "NORTHERN", None, None, 0.0, 0.0, late)]
    df = spark.createDataFrame(rows, INCIDENTS_SCHEMA)
    got = bayes.holdout_hit_rate(df, datetime(2025, 1, 1, tzinfo=timezone.utc)).first()
    assert (got.test_rows, got.hits) == (3, 1)
    assert got.hit_rate == pytest.approx(1 / 3)
