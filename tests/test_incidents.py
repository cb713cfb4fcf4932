import math
import os
import random
from datetime import datetime, timedelta, timezone

from bramble.operators import incidents as inc
from bramble.operators.repeats import near_repeats
from bramble.sources.sinks import PartedTable
from bramble.sources.tables import INCIDENTS_SCHEMA

T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)


def row(pdid, loaded_minutes, category="THEFT", resolution="NONE", district="CENTRAL", day="Friday",
        x=-122.4, y=37.7):
    loaded = T0 + timedelta(minutes=loaded_minutes)
    return (pdid, pdid // 100, T0, category, "desc", day, district, resolution, "1 Block of A ST", x, y, loaded)


ROWS = [row(100, 0), row(100, 0), row(100, 5, resolution="ARREST"), row(200, 1, category="GAMBLING"),
        row(300, 2, district=" SOUTHERN", day=None, x=None, y=None), row(400, 3, district=None, day="friday")]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, INCIDENTS_SCHEMA)


def test_dedup_keeps_versions_and_is_idempotent(spark):
    once = inc.dedup(frame(spark))
    keys = sorted((r.PdId, r.LoadedAt) for r in once.collect())
    assert len(keys) == 5 and len(set(keys)) == 5
    assert sorted(map(tuple, inc.dedup(once).collect())) == sorted(map(tuple, once.collect()))


def test_latest_version(spark):
    got = {r.PdId: r.Resolution for r in inc.latest_versions(frame(spark)).collect()}
    assert got == {100: "ARREST", 200: "NONE", 300: "NONE", 400: "NONE"}


def test_merge_in_any_batch_order_gives_same_table(spark, scratch):
    batches = [ROWS[3:], ROWS[:2], ROWS[2:3]]
    for order, name in ((batches, "a"), (batches[::-1], "b")):
        table = PartedTable(spark, f"{scratch}/{name}", "PdId", INCIDENTS_SCHEMA, parts=4)
        for b in [*order, ROWS[:2]]:
            table.merge(frame(spark, b), inc.latest_versions)
        assert {r.PdId: r.Resolution for r in table.read().collect()} == {100: "ARREST", 200: "NONE", 300: "NONE",
                                                                        400: "NONE"}


def test_merge_rewrites_only_touched_parts_and_survives_a_cut_off_one(spark, scratch):
    table = PartedTable(spark, f"{scratch}/t", "PdId", INCIDENTS_SCHEMA, parts=8)
    table.merge(frame(spark, [row(i, 0) for i in range(200)]), inc.latest_versions)
    before, held = table.folders(), table.read()
    assert len(before) == 8
    touched = table.merge(frame(spark, [row(7, 1, resolution="ARREST")]), inc.latest_versions)
    after = table.folders()
    assert len(touched) == 1 and {part for part in before if before[part] != after[part]} == touched
    assert held.count() == table.read().count() == 200  # what was read before stays readable
    again = PartedTable(spark, f"{scratch}/t", "PdId", INCIDENTS_SCHEMA, parts=8)
    again.merge(frame(spark, [row(7, 2, resolution="CITED")]), inc.latest_versions)
    os.remove(again.folders()[min(touched)].rsplit("/", 1)[0] + "/_SUCCESS")  # as if that merge had not finished
    assert again.read().where("PdId = 7").first().Resolution == "ARREST"
    assert again.merge(frame(spark, []), inc.latest_versions) == set()


def test_near_repeats_equal_brute_force(spark):
    # Made-up offences: few points, times and incidents, so that ties and equal incidents are common.
    rng, rows = random.Random(5), []
    for i in range(500):
        hot = rng.random() < 0.3
        x, y = (-120.5, 90.0) if hot else (rng.randrange(8) * 0.0025, rng.randrange(8) * 0.0025)
        at = T0 + timedelta(hours=rng.choice([0, 672, rng.randrange(3000)]))
        rows.append((i, rng.randrange(40), at, rng.choice("AB"), None, None, None, None, None, None if i % 50 == 0 else x, y, T0))
    got = {r.PdId: (r.prior_PdId, round(r.distance, 12)) for r in near_repeats(frame(spark, rows + rows[:50])).collect()}
    want = near_repeats_by_pairs(rows)
    assert got == want and len(want) > 200


def near_repeats_by_pairs(rows):
    want = {}
    for b in rows:
        found = []
        for a in rows:
            if None not in (a[9], b[9]) and a[3] == b[3] and a[1] != b[1] and timedelta(0) < b[2] - a[2] <= timedelta(days=28):
                distance = math.hypot(a[9] - b[9], a[10] - b[10])
                if round(distance, 9) <= 0.005:
                    found.append((a[2], a[0], round(distance, 12)))
        if found:
            want[b[0]] = max(found)[1:]
    return want


def test_near_repeats_are_found_without_pairing_places(spark):
    # Made-up offences, each at a point of its own, around the edges of tiles and periods and on both sides of zero.
    rng, rows = random.Random(6), []
    for i in range(1200):
        x, y = rng.choice([-0.121, -0.04, 0.04, 0.121]) + rng.uniform(-0.008, 0.008), rng.uniform(-0.006, 0.006)
        at = T0 + timedelta(hours=rng.randrange(15000))
        rows.append((i, i // 2, at, "A", None, None, None, None, None, x, y, T0))
    repeats = near_repeats(frame(spark, rows))
    want = near_repeats_by_pairs(rows)
    assert {r.PdId: (r.prior_PdId, round(r.distance, 12)) for r in repeats.collect()} == want and len(want) > 500
    # Joined with all places near them, offences would multiply with the number of places.
    assert "Join" not in repeats._jdf.queryExecution().executedPlan().toString()


def test_validate_problems_in_order(spark):
    districts = spark.createDataFrame([(1, "CENTRAL", "s", 1.0), (2, "SOUTHERN", "s", 1.0)],
                                      "district_id int, PdDistrict string, station string, area_km2 double")
    got = {r.PdId: (list(r.problems), r.valid) for r in inc.validate(frame(spark), districts).collect()
           if r.PdId != 100}
    assert got == {200: ([], True), 300: (["no_point", "unknown_district", "bad_day"], False),
                   400: (["unknown_district", "bad_day"], False)}
    quarantined = inc.quarantine(frame(spark), districts).collect()
    assert sorted(r.PdId for r in quarantined) == [300, 400]


def test_sql_binds_category_literally(spark):
    df = frame(spark)
    assert inc.category_points_sql(spark, df, "GAMBLING").count() == 1
    assert inc.category_points_sql(spark, df, "GAMBLING' OR '1'='1").count() == 0
    assert inc.category_points_sql(spark, df, "gambling").count() == 0


def test_filter_exact_and_empty(spark):
    df = frame(spark)
    assert inc.filter_incidents(df, ["GAMBLING", "ARSON"]).count() == 1
    assert inc.filter_incidents(df, []).count() == 0
    assert inc.filter_incidents(df, ["THEFT "]).count() == 0


def test_distinct_addresses_close_to_exact(spark):
    from pyspark.sql import functions as F

    big = spark.range(20000).select(
        F.lit(1).cast("long").alias("PdId"), F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("PdDistrict"),
        F.concat(F.lit("addr "), (F.col("id") % 7000).cast("string")).alias("Address"))
    got = {r.PdDistrict: r.addresses for r in inc.distinct_addresses_approx(big).collect()}
    for district, exact in (("A", 3500), ("B", 3500)):
        assert abs(got[district] - exact) <= 0.05 * exact


def test_districts_and_weekdays_put_right(spark):
    districts = spark.createDataFrame([(2, "central", "s", 1.0), (1, "CENTRAL", "s", 1.0), (3, "Ärö", "s", 1.0)],
                                      "district_id int, PdDistrict string, station string, area_km2 double")
    rows = [row(1, 0, district=" Central\t"), row(2, 0, district=None), row(3, 0, district="Mission?"), row(4, 0, district="ärö"),
            row(5, 0, district="ÄRö")]
    got = {r.PdId: r.district for r in inc.with_district(frame(spark, rows), districts).collect()}
    assert got == {1: "CENTRAL", 2: None, 3: None, 4: None, 5: "Ärö"}
    days = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (-1), (0), (86400 * 4), (86400 * 3 - 1) AS v(s)")
    assert [r[0] for r in days.select(inc.weekday_name(days["t"])).collect()] == ["Wednesday", "Thursday", "Monday", "Saturday"]
