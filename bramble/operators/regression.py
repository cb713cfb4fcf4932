"""Ordinary least squares per file through the normal equations.

Each file of ``y,x1,...,xp`` lines is its own problem. A field is numeric when,
stripped of spaces, tabs and carriage returns, it is a finite decimal in plain or
exponent form. A file's width ``w`` is the field count most common among its
all-numeric lines (ties to the larger); valid lines are all-numeric with ``w``
fields. The fit is ``beta = pinv(X'X) X'y`` with a leading 1 in every design row,
singular values below ``rcond`` times the largest treated as zero, so
rank-deficient files get the minimum-norm solution with the intercept in the norm.

Execution plan: lines are parsed once, and X'X and X'y are added up by file and field
count, first within each partition and then over all of them, so even a file holding
most lines never gathers its rows in one task. The count of lines is itself a cell of
X'X, so each file's width is chosen from the sums instead of by a scan of its own. Only
the (w+1)^2 sums per file are solved, per file in parallel, with NumPy's SVD-based
pseudo-inverse. Widths and coefficients reach the lines through joins; store them first,
so that Spark knows their size and broadcasts them only if they are small.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.functions.numeric import field_value, split_fields
from bramble.functions.text import is_blank
from bramble.operators.common import spread
from bramble.session import stored

# The NumPy functions below run in Python workers; shipping them by value means
# executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RCOND = 1e-15
# Sums that a partition holds before it passes them on; they are added up again later.
HELD_SUMS = 2_000_000


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``values`` (doubles, null where a field is not numeric), ``nfields`` and
    ``all_numeric`` to every ``(line_id, file, line)`` row."""
    fields = split_fields(F.col("line"))
    values = F.transform(fields, field_value)
    return (spread(lines).withColumn("values", values)
            .withColumn("nfields", F.size("values"))
            .withColumn("blank", is_blank(F.col("line")) | (F.trim(F.col("line")) == ""))
            .withColumn("all_numeric", ~F.exists("values", lambda v: v.isNull())))


def file_widths(classified: DataFrame) -> DataFrame:
    """``(file, width)``: the most common field count among all-numeric lines, ties to the larger."""
    counts = (classified.where(~F.col("blank") & F.col("all_numeric"))
              .groupBy("file", "nfields").agg(F.count(F.lit(1)).alias("_n")))
    best = F.max_by(F.col("nfields"), F.struct(F.col("_n"), F.col("nfields")))
    return counts.groupBy("file").agg(best.alias("width"))


def with_reasons(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Every line with ``reason``: ``blank``, ``not_numeric``, ``wrong_width`` or null (valid).

    ``widths`` is ``(file, width)``; without it the widths are found first.
    """
    classified = classify_lines(lines)
    if widths is None:
        widths = stored(file_widths(classified), "file-widths")
    reason = (F.when(F.col("blank"), F.lit("blank"))
              .when(~F.col("all_numeric"), F.lit("not_numeric"))
              .when(F.col("width").isNull() | (F.col("nfields") != F.col("width")), F.lit("wrong_width")))
    return classified.join(widths, "file", "left").withColumn("reason", reason)


def _labelled(lines: DataFrame) -> DataFrame:
    kept = [c for c in ("line_id", "file", "fold") if c in lines.columns]
    return lines.select(*kept, F.element_at("values", 1).alias("label"),
                        F.slice("values", 2, F.size("values") - 1).alias("features"))


def parse_lines(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """``(line_id, file, label, features)`` for every valid line; repeats stay separate rows."""
    return _labelled(with_reasons(lines, widths).where(F.col("reason").isNull()))


def numeric_design(lines: DataFrame) -> DataFrame:
    """Label and design row of every all-numeric line, whatever its width; one scan."""
    return add_intercept(_labelled(classify_lines(lines).where(~F.col("blank") & F.col("all_numeric"))))


def rejected_lines(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """The quarantine ``(line_id, file, line, reason)`` of lines that cannot enter a fit."""
    return with_reasons(lines, widths).where(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason")


def add_intercept(points: DataFrame, features: str = "features") -> DataFrame:
    """Replace ``features`` by ``design``: the constant 1.0 followed by the features."""
    design = F.concat(F.array(F.lit(1.0)), F.col(features))
    return points.select(*[c for c in points.columns if c != features], design.alias("design"))


def cross_products(design: DataFrame, *keys: str) -> DataFrame:
    """``(file, *keys, width, i, j, value)``: the cells of X'X by file, ``keys`` and width of
    the design rows; ``j = -1`` marks the cells of X'y. Also works on streams."""
    groups = ["file", *keys]

    def add_up(batches):
        held: dict[tuple, np.ndarray] = {}

        def cells():
            for key, sums in held.items():
                width = sums.shape[0]
                i, j = np.indices(sums.shape)
                yield pd.DataFrame({**dict(zip(groups, key)), "width": width, "i": i.ravel(), "j": j.ravel() - 1,
                                    "value": sums.ravel()})

        for batch in batches:
            for key, rows in batch.groupby([*groups, batch["design"].str.len()], sort=False):
                x = np.concatenate(rows["design"].to_numpy()).reshape(len(rows), -1)
                held[key] = held.get(key, 0.0) + x.T @ np.column_stack([rows["label"], x])
            if sum(sums.size for sums in held.values()) > HELD_SUMS:
                yield from cells()
                held.clear()
        yield from cells()

    types = ", ".join(f"{key} {design.schema[key].dataType.simpleString()}" for key in groups)
    partial = design.select(*groups, "label", "design").mapInPandas(add_up, f"{types}, width int, i int, j int, value double")
    return partial.groupBy(*groups, "width", "i", "j").agg(F.sum("value").alias("value"))


def keep_usual_width(sums: DataFrame) -> DataFrame:
    """Of each file's sums those of its most common width, ties to the larger.

    The first cell of X'X counts the lines, so no other pass is needed.
    """
    lines = F.sum(F.when((F.col("i") == 0) & (F.col("j") == 0), F.col("value"))).over(Window.partitionBy("file", "width"))
    usual = F.max(F.struct("_lines", "width")).over(Window.partitionBy("file"))
    return (sums.withColumn("_lines", lines).withColumn("_usual", usual)
            .where(F.col("width") == F.col("_usual.width")).drop("_lines", "_usual"))


def normal_equations(lines: DataFrame) -> DataFrame:
    """``(file, width, i, j, value)``: X'X (both triangles) and, at ``j = -1``, X'y of each file's valid lines."""
    return keep_usual_width(cross_products(numeric_design(lines)))


def _solve_group(pdf: pd.DataFrame, keys: list[str], rcond: float) -> pd.DataFrame:
    width = int(pdf["i"].max()) + 1
    sums = np.zeros((width, width + 1))
    sums[pdf["i"], pdf["j"] + 1] = pdf["value"]
    moments, gram = sums[:, 0], sums[:, 1:]
    singular = np.linalg.svd(gram, compute_uv=False)
    rank = int(np.sum(singular >= rcond * singular.max())) if singular.max() > 0 else 0
    terms = ["intercept"] + [f"x{i}" for i in range(1, width)]
    inverse = np.linalg.pinv(gram, rcond=rcond)
    return pd.DataFrame({**{key: pdf[key].iloc[0] for key in keys}, "idx": np.arange(width), "term": terms,
                         "coefficient": inverse @ moments, "rank": rank, "spread": np.diag(inverse)})


def solve(sums: DataFrame, *keys: str, rcond: float = RCOND) -> DataFrame:
    """``(file, *keys, idx, term, coefficient, rank, spread)``: ``pinv(X'X) X'y`` per file and ``keys``, intercept first.

    ``spread`` is the coefficient's place on the diagonal of ``pinv(X'X)``: its variance for errors of variance 1.

    Systems are solved in parallel, one small (w x w) system per group.
    """
    groups = ["file", *keys]
    types = ", ".join(f"{key} {sums.schema[key].dataType.simpleString()}" for key in groups)
    return sums.select(*groups, "i", "j", "value").groupBy(*groups).applyInPandas(
        lambda pdf: _solve_group(pdf, groups, rcond), f"{types}, idx int, term string, coefficient double, rank int, spread double")


def fit(lines: DataFrame, rcond: float = RCOND) -> DataFrame:
    """``(file, idx, term, coefficient)`` for every file of numeric lines, from one scan."""
    return solve(normal_equations(lines), rcond=rcond).select("file", "idx", "term", "coefficient")


def _models(coefficients: DataFrame, *keys: str) -> DataFrame:
    """One row per system with its coefficients as an array ``beta``."""
    return coefficients.groupBy("file", *keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("idx", "coefficient"))), lambda s: s["coefficient"]).alias("beta"))


def _predicted(design: Column, beta: Column) -> Column:
    return F.aggregate(F.zip_with(design, beta, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def predictions(design: DataFrame, coefficients: DataFrame) -> DataFrame:
    """``(line_id, file, label, prediction, residual)`` for every design row as wide as its file's fit."""
    joined = design.join(_models(coefficients), "file").where(F.size("design") == F.size("beta"))
    return (joined.withColumn("prediction", _predicted(F.col("design"), F.col("beta")))
            .select("line_id", "file", "label", "prediction",
                    (F.col("label") - F.col("prediction")).alias("residual")))


def fit_quality(lines: DataFrame, rcond: float = RCOND) -> DataFrame:
    """``(file, rows, rank, rss, r2)`` per file with at least one valid line.

    ``r2`` is null when every label of the file is equal. One scan fits, a second one scores.
    """
    sums = stored(normal_equations(lines), "fit-sums")
    solved = stored(solve(sums, rcond=rcond), "fit-coefficients")
    mean = F.max(F.when(F.col("j") == -1, F.col("value"))) / F.max(F.when(F.col("j") == 0, F.col("value")))
    means = sums.where("i = 0").groupBy("file").agg(mean.alias("_mean"))
    scored = predictions(numeric_design(lines), solved).join(means, "file")
    stats = scored.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("residual") * F.col("residual")).alias("rss"),
        F.sum((F.col("label") - F.col("_mean")) ** 2).alias("_sst"),
        (F.min("label") == F.max("label")).alias("_flat"))
    return (stats.join(solved.where("idx = 0").select("file", "rank"), "file")
            .select("file", "rows", "rank", "rss",
                    F.when(~F.col("_flat"), 1 - F.col("rss") / F.col("_sst")).alias("r2")))


def coefficient_errors(lines: DataFrame, rcond: float = RCOND) -> DataFrame:
    """``(file, idx, term, coefficient, std_error, t_value)``: how far each coefficient can be trusted.

    Both are null for a file with no more lines than its design's rank, and ``t_value`` is
    null where the error is 0. One scan fits, a second one adds up the residuals.
    """
    solved = stored(solve(normal_equations(lines), rcond=rcond), "fit-coefficients")
    left = predictions(numeric_design(lines), solved).groupBy("file").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("residual") * F.col("residual")).alias("_rss"))
    free = F.col("_rows") - F.col("rank")
    # Rounding can put the spread of a coefficient without any just below 0.
    error = F.when(free > 0, F.sqrt(F.col("_rss") / free * F.greatest("spread", F.lit(0.0))))
    return (solved.join(left, "file").withColumn("std_error", error)
            .select("file", "idx", "term", "coefficient", "std_error",
                    F.when(F.col("std_error") != 0, F.col("coefficient") / F.col("std_error")).alias("t_value")))


def cross_validation(lines: DataFrame, folds: int = 5, rcond: float = RCOND) -> DataFrame:
    """``(file, rows, rmse)``: how well fits predict lines that they have not seen.

    A line's fold is ``line_id`` modulo ``folds``; each valid line is predicted by the fit on the
    other folds' valid lines, or as 0 if there are none. The sums of each fold come from
    one scan and are combined into the training sums, so no fold is scanned on its own.
    """
    design = numeric_design(lines.withColumn("fold", F.pmod("line_id", F.lit(folds)).cast("int")))
    sums = stored(keep_usual_width(cross_products(design, "fold")), "fold-sums")
    tested = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("tested")
    training = (sums.select("*", tested).where("fold <> tested")
                .groupBy("file", F.col("tested").alias("fold"), "i", "j").agg(F.sum("value").alias("value")))
    fits = _models(solve(training, "fold", rcond=rcond), "fold")
    widths = sums.select("file", "width", "fold").distinct()
    models = stored(widths.join(fits, ["file", "fold"], "left"), "fold-fits")
    scored = design.withColumn("width", F.size("design")).join(models, ["file", "fold", "width"])
    error = F.col("label") - F.coalesce(_predicted(F.col("design"), F.col("beta")), F.lit(0.0))
    return scored.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(error * error)).alias("rmse"))
