import numpy as np
import pytest

from bramble.operators import regression as ols


def lines_df(spark, file_lines):
    rows, i = [], 0
    for file, lines in file_lines.items():
        for line in lines:
            rows.append((i, file, line))
            i += 1
    return spark.createDataFrame(rows, "line_id long, file string, line string")


CASES = {
    "exact": (["1,0,0", "3,1,0", "4,0,1", "6,1,1", "8,2,1"], [1, 2, 3]),
    "noisy": (["2,1", "3,2", "5,3", "4,4"], [1.5, 0.8]),
    "collinear": (["6,1,2", "11,2,4", "16,3,6", "21,4,8"], [1, 1, 2]),
    "constant": (["4,2", "5,2", "6,2"], [1, 2]),
}


def test_known_fits(spark):
    lines = lines_df(spark, {k: v[0] for k, v in CASES.items()})
    got = {}
    for r in ols.fit(lines).collect():
        got.setdefault(r.file, {})[r.idx] = (r.term, r.coefficient)
    for file, (_, beta) in CASES.items():
        coefs = [got[file][i][1] for i in range(len(beta))]
        assert coefs == pytest.approx(beta, abs=1e-9)
        assert got[file][0][0] == "intercept" and got[file][1][0] == "x1"


def test_gram_and_moments(spark):
    sums = ols.normal_equations(lines_df(spark, {"exact": CASES["exact"][0] + ["7,7", "y,x1,x2"]})).collect()
    g, m = np.zeros((3, 3)), np.zeros(3)
    for r in sums:
        if r.j < 0:
            m[r.i] = r.value
        else:
            g[r.i, r.j] = r.value
    assert len(sums) == 12 and {r.width for r in sums} == {3}
    assert g.tolist() == [[5, 4, 3], [4, 6, 3], [3, 3, 3]]
    assert m.tolist() == [22, 25, 18]


def test_wide_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 30))
    y = x @ np.arange(30) + 5
    lines = lines_df(spark, {"wide": [",".join(f"{v:.17g}" for v in [yy, *xx]) for yy, xx in zip(y, x)]})
    beta = sorted((r.idx, r.coefficient) for r in ols.fit(lines).collect())
    assert [c for _, c in beta] == pytest.approx([5.0] + list(range(30)), abs=1e-6)


def test_sums_passed_on_early_give_the_same_fit(spark, monkeypatch):
    lines = lines_df(spark, {k: v[0] for k, v in CASES.items()})
    plain = {(r.file, r.idx): r.coefficient for r in ols.fit(lines).collect()}
    monkeypatch.setattr(ols, "HELD_SUMS", 0)
    assert {(r.file, r.idx): r.coefficient for r in ols.fit(lines).collect()} == pytest.approx(plain, abs=1e-9)


def test_cross_validation_against_numpy(spark):
    rng = np.random.default_rng(5)
    data = np.column_stack([rng.normal(size=23), rng.normal(size=(23, 2))])
    lines = lines_df(spark, {"f": [",".join(map(repr, map(float, row))) for row in data] + ["1,2"], "one": ["3,1"]})
    got = {r.file: (r.rows, r.rmse) for r in ols.cross_validation(lines).collect()}
    x, fold, errors = np.hstack([np.ones((23, 1)), data[:, 1:]]), np.arange(23) % 5, []
    for f in range(5):
        beta = np.linalg.lstsq(x[fold != f], data[fold != f, 0], rcond=None)[0]
        errors += list(data[fold == f, 0] - x[fold == f] @ beta)
    assert got["f"] == (23, pytest.approx(np.sqrt(np.mean(np.square(errors)))))
    assert got["one"] == (1, 3.0)  # no other fold to learn from, so it is predicted as 0


def test_parse_rules_and_rejects(spark):
    # Dirty numeric lines made up for this test: header, NA, empty field, bad number,
    # padding, exponent forms, carriage return, wrong width and blank lines.
    raw = ["y,x1,x2", "1,2,3", " 4 ,\t5, 6\r", "7,NA,8", "1.2.3,1,1", "9,,1", "", "  ", "1e1,2E-1,+.5",
           "1,2", "1,2,3,4", "inf,1,1", "1e999,1,1", "5.,6,7"]
    lines = lines_df(spark, {"f": raw})
    parsed = {r.line_id: (r.label, list(r.features)) for r in ols.parse_lines(lines).collect()}
    assert parsed == {1: (1.0, [2.0, 3.0]), 2: (4.0, [5.0, 6.0]), 8: (10.0, [0.2, 0.5]), 13: (5.0, [6.0, 7.0])}
    rejects = {r.line_id: r.reason for r in ols.rejected_lines(lines).collect()}
    assert rejects == {0: "not_numeric", 3: "not_numeric", 4: "not_numeric", 5: "not_numeric", 6: "blank",
                       7: "blank", 9: "wrong_width", 10: "wrong_width", 11: "not_numeric", 12: "not_numeric"}
    assert len(parsed) + len(rejects) == len(raw)


def test_width_ties_go_to_larger(spark):
    lines = lines_df(spark, {"f": ["1,2", "3,4", "1,2,3", "4,5,6"]})
    assert {r.file: r.width for r in ols.file_widths(ols.classify_lines(lines)).collect()} == {"f": 3}


def test_predictions_are_orthogonal_to_design(spark):
    lines = lines_df(spark, {k: v[0] for k, v in CASES.items()})
    design = ols.add_intercept(ols.parse_lines(lines))
    preds = ols.predictions(design, ols.fit(lines)).join(design.select("line_id", "design"), "line_id").collect()
    by_file = {}
    for r in preds:
        by_file.setdefault(r.file, []).append((r.residual, list(r.design)))
    for file, rows in by_file.items():
        res = np.array([r for r, _ in rows])
        x = np.array([d for _, d in rows])
        assert np.allclose(x.T @ res, 0, atol=1e-8)


def test_fit_quality(spark):
    lines = lines_df(spark, {"exact": CASES["exact"][0], "collinear": CASES["collinear"][0],
                             "flat": ["3,1", "3,2", "3,5"]})
    got = {r.file: r for r in ols.fit_quality(lines).collect()}
    assert got["exact"].rows == 5 and got["exact"].rank == 3
    assert got["exact"].rss == pytest.approx(0, abs=1e-12) and got["exact"].r2 == pytest.approx(1)
    assert got["collinear"].rank == 2
    assert got["flat"].r2 is None


def test_fits_against_numpy_on_odd_tables(spark, odd_tables):
    import math
    import re
    from collections import Counter

    import pandas as pd

    from bramble.plans import regression_jobs

    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def values(line):
        out = []
        for field in line.split(","):
            f = field.strip(" \t\r")
            v = float(f) if number.fullmatch(f) else None
            out.append(v if v is not None and math.isfinite(v) else None)
        return out

    pdf = pd.read_parquet(f"{odd_tables}/yx_lines.parquet")
    rows = {}
    for r in pdf.itertuples():
        if r.line.strip(" \t\r\n") == "" or all(ord(c) <= 32 for c in r.line):
            continue
        v = values(r.line)
        if all(x is not None for x in v):
            rows.setdefault(r.file, []).append(v)
    expected, quality = {}, {}
    for file, vs in rows.items():
        counts = Counter(len(v) for v in vs)
        width = max(counts, key=lambda w: (counts[w], w))
        data = np.array([v for v in vs if len(v) == width])
        x = np.hstack([np.ones((len(data), 1)), data[:, 1:]])
        y = data[:, 0]
        beta = np.linalg.pinv(x.T @ x, rcond=1e-15) @ (x.T @ y)
        expected[file] = beta
        resid = y - x @ beta
        quality[file] = (len(data), float(resid @ resid))
    got = {}
    for r in regression_jobs.linreg_fit(spark, odd_tables).collect():
        got.setdefault(r.file, {})[r.idx] = r.coefficient
    assert got.keys() == expected.keys()
    for file, beta in expected.items():
        assert [got[file][i] for i in range(len(beta))] == pytest.approx(list(beta), rel=1e-6, abs=1e-6)
    for r in regression_jobs.ols_fit_quality(spark, odd_tables).collect():
        assert r.rows == quality[r.file][0]
        assert r.rss == pytest.approx(quality[r.file][1], rel=1e-6, abs=1e-6)


def test_coefficient_errors_follow_the_textbook(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(40), rng.normal(size=(40, 2))])
    y = x @ [1.0, 2.0, -3.0] + rng.normal(size=40)
    lines = [",".join(map(repr, map(float, (label, *row[1:])))) for label, row in zip(y, x)]
    got = {}
    for r in ols.coefficient_errors(lines_df(spark, {"a": lines, "pair": ["1,2", "3,5"], "none": ["x"]})).collect():
        got.setdefault(r.file, {})[r.idx] = (r.std_error, r.t_value)
    beta, rss = np.linalg.lstsq(x, y)[:2]
    errors = np.sqrt(rss[0] / 37 * np.diag(np.linalg.inv(x.T @ x)))
    assert [got["a"][i][0] for i in range(3)] == pytest.approx(errors)
    assert [got["a"][i][1] for i in range(3)] == pytest.approx(beta / errors)
    assert got["pair"] == {0: (None, None), 1: (None, None)} and got.keys() == {"a", "pair"}
