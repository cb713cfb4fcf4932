"""Naive Bayes category prediction over incident reports.

The model is three families of counts: rows per category (``n``, with ``N`` all
rows), rows per category in a district (``n_d``) and rows per category on a weekday
(``n_w``). Every row counts, repeats and later versions included; matching is exact
(case and white space matter) and nulls never match. Query values are bound as
literals, never pasted into SQL text.

All counts of one query come from a single aggregation over the incidents with
conditional counts, so the table is scanned once and partially aggregated per
category before the shuffle; everything downstream is category-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.functions.scoring import class_score, laplace_score, reference_score
from bramble.operators.common import collect_bounded
from bramble.session import stored

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
ALPHA = 1.0
VOCABULARY = 17.0
MAX_CLASSES = 100_000


def class_counts(incidents: DataFrame, label: str = "Category") -> DataFrame:
    """``(category, n)``: rows per category."""
    return incidents.groupBy(F.col(label).alias("category")).agg(F.count(F.lit(1)).alias("n"))


def class_priors(incidents: DataFrame, label: str = "Category") -> DataFrame:
    """``(category, n, total, prior)``; the total is summed over the category-sized counts."""
    counts = class_counts(incidents, label)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("category", "n", total.cast("bigint").alias("total")).withColumn(
        "prior", F.col("n") / F.col("total"))


def conditional_counts(incidents: DataFrame, district: str, day: str,
                       label: str = "Category") -> DataFrame:
    """``(feature, value, category, cnt)``: rows per category in the district and on the day.

    Only categories with ``cnt > 0`` appear. Both counts come from one scan.
    """
    counts = incidents.groupBy(F.col(label).alias("category")).agg(
        F.count_if(F.col("PdDistrict") == F.lit(district)).alias("n_d"),
        F.count_if(F.col("DayOfWeek") == F.lit(day)).alias("n_w"))
    pairs = F.array(
        F.struct(F.lit("PdDistrict").alias("feature"), F.lit(district).alias("value"), F.col("n_d").alias("cnt")),
        F.struct(F.lit("DayOfWeek").alias("feature"), F.lit(day).alias("value"), F.col("n_w").alias("cnt")))
    return (counts.select("category", F.inline(pairs))
            .where(F.col("cnt") > 0)
            .select("feature", "value", "category", "cnt"))


def joined_counts(incidents: DataFrame, district: str, day: str,
                  label: str = "Category") -> DataFrame:
    """``(category, n, prior, n_district, n_day)`` from one scan; missing evidence counts are 0."""
    counts = incidents.groupBy(F.col(label).alias("category")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("PdDistrict") == F.lit(district)).alias("n_district"),
        F.count_if(F.col("DayOfWeek") == F.lit(day)).alias("n_day"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("category", "n", (F.col("n") / total).alias("prior"),
                         "n_district", "n_day")


def _with_total(incidents: DataFrame, district: str, day: str, label: str) -> DataFrame:
    counts = incidents.groupBy(F.col(label).alias("category")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("PdDistrict") == F.lit(district)).alias("n_d"),
        F.count_if(F.col("DayOfWeek") == F.lit(day)).alias("n_w"))
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy()))


def scores(incidents: DataFrame, district: str, day: str, alpha: float = ALPHA,
           vocabulary: float = VOCABULARY, label: str = "Category") -> DataFrame:
    """``(category, score_reference, score_laplace)`` for every category of one query."""
    c = _with_total(incidents, district, day, label)
    args = (F.col("n"), F.col("total"), F.col("n_d"), F.col("n_w"), alpha, vocabulary)
    return c.select("category", reference_score(*args).alias("score_reference"),
                    laplace_score(*args).alias("score_laplace"))


def top_classes(scored: DataFrame, k: int = 3, score: str = "score") -> DataFrame:
    """``(position, category, score)``: the ``k`` best, ties by category ascending.

    Equal scores stay separate rows.
    """
    window = Window.orderBy(F.desc(score), F.asc("category"))
    return (scored.select("category", F.col(score).alias("score"))
            .withColumn("position", F.row_number().over(window).cast("int"))
            .where(F.col("position") <= k)
            .select("position", "category", "score"))


def predict_top(incidents: DataFrame, district: str, day: str, alpha: float = ALPHA,
                vocabulary: float | None = VOCABULARY, formula: str = "laplace", k: int = 3,
                label: str = "Category") -> DataFrame:
    """The ``k`` most likely categories for one district and weekday.

    ``vocabulary`` defaults to the number of distinct non-null districts plus weekdays
    when ``None``.
    """
    if vocabulary is None:
        vocabulary = float(incidents.agg(
            (F.count_distinct("PdDistrict") + F.count_distinct("DayOfWeek")).alias("v")).first()["v"])
    c = _with_total(incidents, district, day, label)
    scored = c.select("category", class_score(F.col("n"), F.col("total"), F.col("n_d"), F.col("n_w"),
                                              alpha, vocabulary, formula).alias("score"))
    return top_classes(scored, k)


def count_model(incidents: DataFrame, label: str = "Category") -> DataFrame:
    """The full count model ``(category, feature, value, cnt)``.

    One row per category and raw non-null district, one per category and raw non-null
    weekday, and one ``('*', '*')`` row per category holding its total ``n``. Any
    district/weekday query can be answered from this table without rescanning incidents.
    """
    entries = F.array(
        F.struct(F.lit("PdDistrict").alias("feature"), F.col("PdDistrict").alias("value")),
        F.struct(F.lit("DayOfWeek").alias("feature"), F.col("DayOfWeek").alias("value")),
        F.struct(F.lit("*").alias("feature"), F.lit("*").alias("value")))
    return (incidents.select(F.col(label).alias("category"), F.inline(entries))
            .where(F.col("value").isNotNull())
            .groupBy("category", "feature", "value")
            .agg(F.count(F.lit(1)).alias("cnt")))


def _score_cells(model: DataFrame, cells: DataFrame, alpha: float, vocabulary: float,
                 k: int) -> DataFrame:
    """Top ``k`` Laplace-scored categories for every ``(PdDistrict, DayOfWeek)`` cell.

    ``model`` is a count model; it is stored first, so that its three uses count the incidents
    once. ``cells`` is distributed. Each cell is paired with
    every category by exploding the (checked, category-sized) class list, and the
    evidence counts are attached with equi-joins on ``(category, value)``.
    """
    model = stored(model, "count-model")
    classes = model.where(F.col("feature") == "*").select("category", F.col("cnt").alias("n"))
    class_rows = collect_bounded(classes, MAX_CLASSES, "category list")
    total = sum(r["n"] for r in class_rows)
    if not class_rows:
        return cells.sparkSession.createDataFrame(
            [], "PdDistrict string, DayOfWeek string, position int, category string, score double")
    class_array = F.array(*[F.struct(F.lit(r["category"]).alias("category"), F.lit(r["n"]).alias("n"))
                            for r in class_rows])
    pairs = cells.select("PdDistrict", "DayOfWeek", F.inline(class_array))
    by_district = model.where(F.col("feature") == "PdDistrict").select(
        "category", F.col("value").alias("PdDistrict"), F.col("cnt").alias("n_d"))
    by_day = model.where(F.col("feature") == "DayOfWeek").select(
        "category", F.col("value").alias("DayOfWeek"), F.col("cnt").alias("n_w"))
    scored = (pairs.join(by_district, ["category", "PdDistrict"], "left")
              .join(by_day, ["category", "DayOfWeek"], "left")
              .select("PdDistrict", "DayOfWeek", "category",
                      laplace_score(F.col("n"), F.lit(total), F.coalesce("n_d", F.lit(0)),
                                    F.coalesce("n_w", F.lit(0)), alpha, vocabulary).alias("score")))
    window = Window.partitionBy("PdDistrict", "DayOfWeek").orderBy(F.desc("score"), F.asc("category"))
    return (scored.withColumn("position", F.row_number().over(window).cast("int"))
            .where(F.col("position") <= k)
            .select("PdDistrict", "DayOfWeek", "position", "category", "score"))


def top_for_all_cells(incidents: DataFrame, districts: DataFrame, alpha: float = ALPHA,
                      vocabulary: float = VOCABULARY, k: int = 3,
                      label: str = "Category") -> DataFrame:
    """``(PdDistrict, DayOfWeek, position, category, score)`` for every district x weekday.

    A dispatch lookup table: every district code crossed with the seven weekday names,
    each with its ``k`` best Laplace-scored categories.
    """
    cells = districts.select("PdDistrict", F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("DayOfWeek"))
    return _score_cells(count_model(incidents, label), cells, alpha, vocabulary, k)


def holdout_hit_rate(incidents: DataFrame, split_at, alpha: float = ALPHA,
                     vocabulary: float = VOCABULARY, k: int = 3,
                     label: str = "Category") -> DataFrame:
    """``(test_rows, hits, hit_rate)``: how often the true category is in the predicted top ``k``.

    Training uses rows with ``Dates`` before ``split_at``; test rows are the later ones
    with a district and a weekday. Test rows are first counted per
    ``(district, weekday, category)``, so the large side is pre-aggregated before it
    meets the small per-cell prediction table.
    """
    cut = F.lit(split_at).cast("timestamp")
    train = incidents.where(F.col("Dates") < cut)
    test = incidents.where((F.col("Dates") >= cut) & F.col("PdDistrict").isNotNull()
                           & F.col("DayOfWeek").isNotNull())
    test_counts = test.groupBy("PdDistrict", "DayOfWeek", F.col(label).alias("category")).agg(
        F.count(F.lit(1)).alias("rows"))
    cells = test_counts.select("PdDistrict", "DayOfWeek").distinct()
    predicted = _score_cells(count_model(train, label), cells, alpha, vocabulary, k).select(
        "PdDistrict", "DayOfWeek", "category", F.lit(1).alias("_hit"))
    joined = test_counts.join(predicted, ["PdDistrict", "DayOfWeek", "category"], "left")
    agg = joined.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("test_rows"),
                     F.coalesce(F.sum(F.when(F.col("_hit") == 1, F.col("rows"))), F.lit(0))
                     .cast("bigint").alias("hits"))
    return agg.select("test_rows", "hits",
                      F.when(F.col("test_rows") > 0, F.col("hits") / F.col("test_rows")).alias("hit_rate"))
