import glob
import math
import os
import shutil
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bramble.operators import bayes, incidents as inc
from bramble.operators import regression as ols
from bramble.sources.sinks import PartedTable, VersionedState, VersionedTable
from bramble.sources.tables import INCIDENT_CHANGES_SCHEMA, INCIDENTS_SCHEMA, YX_LINES_SCHEMA
from bramble.streaming import incidents as si
from bramble.streaming import models as sm
from bramble.streaming.sources import read_table_stream


def split_table(spark, src_tables, name, order, dest_tables, parts, first_parts):
    """Copy a table as ``parts`` files in ``order``; only the first ``first_parts`` land now."""
    pdf = pd.read_parquet(os.path.join(src_tables, f"{name}.parquet"), dtype_backend="pyarrow").sort_values(order, kind="stable")
    size = (len(pdf) + parts - 1) // parts
    chunks = [pdf.iloc[i * size:(i + 1) * size] for i in range(parts)]
    folder = os.path.join(dest_tables, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        target = os.path.join(folder, f"part-{i:04d}.parquet")
        staged = os.path.join(dest_tables, f"staged-{name}-{i:04d}.parquet")
        chunk.to_parquet(staged, index=False)
        if i < first_parts:
            shutil.move(staged, target)
    return folder, len(pdf)


def land_rest(dest_tables, name, parts):
    folder = os.path.join(dest_tables, f"{name}.parquet")
    for i in range(parts):
        staged = os.path.join(dest_tables, f"staged-{name}-{i:04d}.parquet")
        if os.path.exists(staged):
            shutil.move(staged, os.path.join(folder, f"part-{i:04d}.parquet"))


def run_twice(spark, tables, name, parts, start):
    """Run ``start(stream)`` to the end of the first files, then again after the rest arrive."""
    start(read_table_stream(spark, tables, name, max_files_per_trigger=1)).awaitTermination()
    land_rest(tables, name, parts)
    start(read_table_stream(spark, tables, name, max_files_per_trigger=1)).awaitTermination()


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def incident_stream_tables(spark, odd_tables, scratch):
    split_table(spark, odd_tables, "incidents", ["LoadedAt"], scratch, parts=4, first_parts=2)
    return scratch


def test_stream_dedup_with_restart(spark, odd_tables, incident_stream_tables):
    base = incident_stream_tables
    run_twice(spark, base, "incidents", 4,
              lambda s: si.stream_dedup(s, f"{base}/out/clean", f"{base}/out/ck"))
    got = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{base}/out/clean").select(*INCIDENTS_SCHEMA.names)
    expected = inc.dedup(spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd_tables}/incidents.parquet"))
    assert sorted_rows(got) == sorted_rows(expected)


def test_stream_latest_and_daily_counts_with_restart(spark, odd_tables, incident_stream_tables):
    base = incident_stream_tables
    run_twice(spark, base, "incidents", 4,
              lambda s: si.stream_daily_counts(s, f"{base}/out/state", f"{base}/out/ck"))
    source = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd_tables}/incidents.parquet")
    latest = inc.latest_versions(source)
    state = VersionedState(spark, f"{base}/out/state")
    assert sorted_rows(state.read("current", INCIDENTS_SCHEMA)) == sorted_rows(latest)
    expected = (latest.groupBy(si.utc_day(F.col("Dates")).alias("day"), F.col("Category").alias("category"))
                .agg(F.count(F.lit(1)).alias("offences")))
    assert sorted_rows(state.read("counts", si.DAILY_COUNTS_SCHEMA)) == sorted_rows(expected)


def test_stream_latest_table(spark, odd_tables, incident_stream_tables):
    base = incident_stream_tables
    run_twice(spark, base, "incidents", 4,
              lambda s: si.stream_latest(s, PartedTable(spark, f"{base}/out/current", "PdId", INCIDENTS_SCHEMA), f"{base}/out/ck"))
    source = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd_tables}/incidents.parquet")
    got = PartedTable(spark, f"{base}/out/current", "PdId", INCIDENTS_SCHEMA).read()
    assert sorted_rows(got) == sorted_rows(inc.latest_versions(source))


@pytest.mark.parametrize("order", ["change_id", "PdId"])
def test_stream_changes_with_restart_in_any_order(spark, odd_tables, scratch, order):
    split_table(spark, odd_tables, "incident_changes", [order], scratch, parts=4, first_parts=2)
    table = PartedTable(spark, f"{scratch}/out/current", "PdId", INCIDENT_CHANGES_SCHEMA, parts=4)
    source = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd_tables}/incidents.parquet")
    si.load_export(table, source)
    run_twice(spark, scratch, "incident_changes", 4, lambda s: si.stream_changes(s, table, f"{scratch}/out/ck"))
    newest = {}
    for r in source.collect():
        newest[r.PdId] = max(newest.get(r.PdId, ()), (r.LoadedAt, -math.inf, tuple(r)), key=lambda v: v[:2])
    for r in spark.read.schema(INCIDENT_CHANGES_SCHEMA).parquet(f"{odd_tables}/incident_changes.parquet").collect():
        state = (r.LoadedAt, r.change_id, None if r.withdrawn else tuple(r)[2:])
        newest[r.PdId] = max(newest.get(r.PdId, state), state, key=lambda v: v[:2])
    assert any(state[2] is None for state in newest.values())
    assert sorted_rows(si.current_incidents(table)) == sorted((s[2] for s in newest.values() if s[2]), key=repr)
    assert table.read().where("withdrawn AND Category IS NOT NULL").isEmpty()


def test_stream_count_model(spark, odd_tables, incident_stream_tables):
    base = incident_stream_tables
    run_twice(spark, base, "incidents", 4,
              lambda s: sm.stream_count_model(s, f"{base}/out/model", f"{base}/out/ck"))
    source = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd_tables}/incidents.parquet")
    got = VersionedTable(spark, f"{base}/out/model").read(sm.COUNT_MODEL_SCHEMA)
    assert sorted_rows(got) == sorted_rows(bayes.count_model(source))


@pytest.mark.parametrize("first_parts", [1, 4])
def test_stream_window_counts_drop_late_rows_however_batches_are_cut(spark, odd_tables, scratch, first_parts):
    split_table(spark, odd_tables, "incidents", ["LoadedAt"], scratch, parts=4, first_parts=first_parts)
    run_twice(spark, scratch, "incidents", 4,
              lambda s: si.stream_window_counts(s, f"{scratch}/out/w", f"{scratch}/out/ck"))
    got = VersionedState(spark, f"{scratch}/out/w").read("counts", si.WINDOW_COUNTS_SCHEMA)
    source = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd_tables}/incidents.parquet")
    rows = source.select(F.unix_seconds("LoadedAt"), F.unix_seconds("Dates"), "PdDistrict").collect()
    newest = {}
    for loaded, event, _ in rows:
        newest[loaded // 3600] = max(event, newest.get(loaded // 3600, event))
    limits, seen = {}, None
    for hour in sorted(newest):
        limits[hour], seen = seen, max(newest[hour], seen or newest[hour])
    kept = [(event // 3600 * 3600, district) for loaded, event, district in rows
            if limits[loaded // 3600] is None or event >= limits[loaded // 3600] - 7 * 86400]
    assert len(kept) < len(rows)
    assert Counter(kept) == {(r[0], r[1]): r[2] for r in got.select(F.unix_seconds("window_start"), "PdDistrict", "offences").collect()}


def test_files_of_old_times_and_out_of_load_order_are_read(spark, odd_tables, scratch):
    source = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd_tables}/incidents.parquet")
    middle = source.approxQuantile("PdId", [0.5], 0.01)[0]
    folder = f"{scratch}/incidents.parquet"
    later = source.orderBy(F.desc("LoadedAt"))

    def run():
        stream = read_table_stream(spark, scratch, "incidents", max_files_per_trigger=1)
        si.stream_dedup(stream, f"{scratch}/clean", f"{scratch}/ck").awaitTermination()

    later.where(F.col("PdId") >= middle).coalesce(1).write.parquet(folder)
    run()
    later.where(F.col("PdId") < middle).coalesce(1).write.mode("append").parquet(folder)
    newest = max(glob.glob(f"{folder}/*.parquet"), key=os.path.getmtime)
    os.utime(newest, (os.path.getmtime(newest) - 30 * 86400,) * 2)
    run()
    got = spark.read.parquet(f"{scratch}/clean").select(*INCIDENTS_SCHEMA.names)
    assert sorted_rows(got) == sorted_rows(inc.dedup(source))


def test_stream_linreg_equals_batch_fit(spark, odd_tables, scratch):
    split_table(spark, odd_tables, "yx_lines", ["line_id"], scratch, parts=3, first_parts=1)
    lines = spark.read.schema(YX_LINES_SCHEMA).parquet(f"{odd_tables}/yx_lines.parquet")
    run_twice(spark, scratch, "yx_lines", 3,
              lambda s: sm.stream_normal_equations(s, f"{scratch}/out/sums", f"{scratch}/out/ck"))
    got = {(r.file, r.idx): r.coefficient
           for r in sm.coefficients_from_sums(VersionedTable(spark, f"{scratch}/out/sums").read()).collect()}
    expected = {(r.file, r.idx): r.coefficient for r in ols.fit(lines).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6)
