"""Incident export hygiene: filtering, bound-parameter SQL, de-duplication, the
current-version table and row validation.

Rows with equal ``(PdId, LoadedAt)`` are identical copies of one delivery; a later
``LoadedAt`` for the same ``PdId`` is a newer version of that offence row.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.text import clean_title
from bramble.operators.bayes import WEEKDAYS
from bramble.operators.common import collect_bounded

INCIDENT_COLUMNS = ["PdId", "IncidntNum", "Dates", "Category", "Descript", "DayOfWeek",
                    "PdDistrict", "Resolution", "Address", "X", "Y", "LoadedAt"]
MAX_DISTRICTS = 100_000

# Statement for one category's coordinates; the category is a named parameter
# marker bound at execution, never pasted into the text.
CATEGORY_POINTS_SQL = "SELECT PdId, X, Y FROM {incidents} WHERE Category = :category"


def filter_incidents(incidents: DataFrame, values: Sequence[str], column: str = "Category") -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; an empty list gives no rows."""
    values = list(values)
    if not values:
        return incidents.where(F.lit(False))
    return incidents.where(F.col(column).isin(values))


def category_points_sql(spark: SparkSession, incidents: DataFrame, category: str) -> DataFrame:
    """``(PdId, X, Y)`` of one category through SQL with the category as a bound value.

    A value such as ``GAMBLING' OR '1'='1`` is matched literally and returns no rows.
    """
    return spark.sql(CATEGORY_POINTS_SQL, args={"category": category}, incidents=incidents)


def dedup(incidents: DataFrame) -> DataFrame:
    """One row per distinct ``(PdId, LoadedAt)``; later versions stay as their own rows.

    Idempotent: running it on its own output changes nothing.
    """
    return incidents.dropDuplicates(["PdId", "LoadedAt"])


def latest_versions(incidents: DataFrame) -> DataFrame:
    """One row per ``PdId``: the version with the greatest ``LoadedAt``, all columns unchanged.

    ``max_by`` is a partial aggregate, so versions are reduced map-side before the shuffle.
    """
    cols = [c for c in incidents.columns if c != "PdId"]
    latest = F.max_by(F.struct(*cols), F.col("LoadedAt"))
    return (incidents.groupBy("PdId").agg(latest.alias("_v"))
            .select("PdId", *[F.col(f"_v.{c}").alias(c) for c in cols])
            .select(*incidents.columns))


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the ``current`` table keyed by PdId.

    Unseen ids are inserted; a stored row is replaced only by a strictly later
    ``LoadedAt``. The result does not depend on how the input is split into batches or
    in which order they arrive, and merging the same batch again changes nothing.
    """
    rows = batch.select(*INCIDENT_COLUMNS)
    if current is not None:
        rows = current.select(*INCIDENT_COLUMNS).unionByName(rows)
    return latest_versions(rows)


def newest_changes(rows: DataFrame) -> DataFrame:
    """Per ``PdId`` the newest version or withdrawal among rows with ``change_id`` and ``withdrawn``.

    Equally new ones count by ``change_id``; a row without one, from an export, counts least.
    Withdrawals stay as rows without details, so that an older version that arrives later
    doesn't bring the offence back.
    """
    details = [c for c in INCIDENT_COLUMNS if c not in ("PdId", "LoadedAt")]
    values = F.struct("LoadedAt", "change_id", "withdrawn", *[F.when(~F.col("withdrawn"), F.col(c)).alias(c) for c in details])
    newest = rows.groupBy("PdId").agg(F.max_by(values, F.struct("LoadedAt", "change_id")).alias("newest"))
    return newest.select("PdId", "newest.*").select(*rows.columns)


def validate(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """``(PdId, LoadedAt, problems, valid)`` per distinct row version.

    ``problems`` lists, in this order: ``no_point`` (X or Y null), ``unknown_district``
    (null or not exactly a known district code), ``bad_day`` (null or not exactly a
    weekday name). Impossible coordinates are not a problem by this rule.
    """
    codes = [r["PdDistrict"] for r in collect_bounded(
        districts.select("PdDistrict").distinct(), MAX_DISTRICTS, "district codes")]
    known = F.col("PdDistrict").isin(codes) if codes else F.lit(False)
    checks = [
        F.when(F.col("X").isNull() | F.col("Y").isNull(), F.lit("no_point")),
        F.when(F.col("PdDistrict").isNull() | ~known, F.lit("unknown_district")),
        F.when(F.col("DayOfWeek").isNull() | ~F.col("DayOfWeek").isin(list(WEEKDAYS)), F.lit("bad_day")),
    ]
    problems = F.filter(F.array(*checks), lambda p: p.isNotNull())
    # Copies sharing (PdId, LoadedAt) are identical, so only the checked columns need
    # to be de-duplicated; long text columns never enter the shuffle.
    needed = incidents.select("PdId", "LoadedAt", "X", "Y", "PdDistrict", "DayOfWeek")
    return (dedup(needed).select("PdId", "LoadedAt", problems.alias("problems"))
            .withColumn("valid", F.size("problems") == 0))


def _district_key(code: Column) -> Column:
    return F.translate(clean_title(code), ascii_lowercase, ascii_uppercase)


def with_district(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``district``: the listed code that ``PdDistrict`` means, null if there is none.

    Codes are compared without outer characters up to U+0020 and without the case of ASCII
    letters; of several matches the one with the lowest ``district_id`` counts.
    """
    listed = districts.groupBy(_district_key(F.col("PdDistrict")).alias("_key")).agg(
        F.min_by("PdDistrict", "district_id").alias("district"))
    rows = collect_bounded(listed.where(F.col("_key").isNotNull()), MAX_DISTRICTS, "district codes")
    known = incidents.sparkSession.createDataFrame(rows, "_key string, district string")
    return incidents.join(F.broadcast(known), _district_key(F.col("PdDistrict")) == F.col("_key"), "left").drop("_key")


def weekday_name(time: Column) -> Column:
    """English weekday of the UTC date, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.get(F.array(*map(F.lit, WEEKDAYS)), F.pmod(days + 3, F.lit(7)))  # day 0 was a Thursday


def quarantine(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Full rows (one per distinct version) that fail validation, with their ``problems``."""
    checked = validate(incidents, districts).where(~F.col("valid")).select("PdId", "LoadedAt", "problems")
    return dedup(incidents).join(checked, ["PdId", "LoadedAt"])


def distinct_addresses_approx(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(PdDistrict, addresses)``: approximate distinct non-null addresses per raw district.

    HyperLogLog++ sketches are built per partition and merged, so repeats cost nothing
    and no address list is ever gathered.
    """
    return incidents.groupBy("PdDistrict").agg(
        F.approx_count_distinct("Address", rsd).cast("bigint").alias("addresses"))
