import math

import pytest
from pyspark.sql import functions as F

import brute
from bramble.operators import graph


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


# A small graph with a repeated link, a self-link, a dead end and a page that only links out.
PAIRS = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "a"),
         ("c", "e"), ("b", "Ünï")]


def test_contributions_sum_per_source(spark):
    rows = graph.rank_contributions(edges_df(spark, PAIRS)).collect()
    assert len(rows) == len(PAIRS)
    totals = {}
    for r in rows:
        totals[r.src] = totals.get(r.src, 0.0) + r.contribution
    assert all(math.isclose(v, 0.15) for v in totals.values())


def test_inflow_zero_for_sources_only(spark):
    got = {r.page: r.inflow for r in graph.rank_inflow(edges_df(spark, PAIRS)).collect()}
    assert got["d"] == 0.0
    assert math.isclose(sum(got.values()), 0.15 * 4)


def test_ranks_match_brute_force_and_mass_law(spark):
    edges = edges_df(spark, PAIRS)
    steps = [dict((r.page, r.rank) for r in s.collect()) for s in graph.pagerank_steps(edges, 3)]
    expected = brute.pagerank(PAIRS, 3)
    sources = {s for s, _ in PAIRS}
    prev = {n: 0.15 for n in steps[0]}
    for got, exp in zip(steps, expected):
        assert got == pytest.approx(exp, rel=1e-12)
        assert min(got.values()) >= 0.15
        law = 0.15 * len(got) + 0.85 * sum(v for k, v in prev.items() if k in sources)
        assert math.isclose(sum(got.values()), law, rel_tol=1e-12)
        prev = got


def test_results_do_not_depend_on_partitioning(spark):
    one = edges_df(spark, PAIRS).coalesce(1)
    many = edges_df(spark, PAIRS).repartition(7)
    a = {r.page: r.rank for r in graph.pagerank(one).collect()}
    b = {r.page: r.rank for r in graph.pagerank(many).collect()}
    assert a == pytest.approx(b, rel=1e-12)


def test_until_converged_solves_fixed_point(spark):
    edges = edges_df(spark, PAIRS)
    rows = graph.pagerank_until_converged(edges).collect()
    ranks = {r.page: r.rank for r in rows}
    assert len({r.steps for r in rows}) == 1
    deg = {}
    for s, _ in PAIRS:
        deg[s] = deg.get(s, 0) + 1
    for page, rank in ranks.items():
        inflow = sum(ranks[s] / deg[s] for s, d in PAIRS if d == page)
        assert math.isclose(rank, 0.15 + 0.85 * inflow, rel_tol=1e-5)


def test_top_ranked_orders_ties_by_page(spark):
    ranks = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "page string, rank double")
    got = [(r.position, r.page) for r in graph.top_ranked(ranks, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_quantiles_within_error(spark):
    n = 5000
    ranks = spark.range(n).select(F.col("id").cast("string").alias("page"), (F.col("id") * 0.5).alias("rank"))
    got = graph.rank_quantiles(ranks).collect()
    values = [r.rank for r in got]
    assert values == sorted(values)
    for r in got:
        position = r.rank / 0.5
        assert abs(position - r.q * n) <= 0.01 * n


def test_canonical_targets(spark):
    pairs = [("a", "B|label"), ("a", "B#Notes"), ("a", " B "), ("a", "|x"), ("a", "b")]
    got = sorted((r.src, r.dst) for r in graph.canonical_targets(edges_df(spark, pairs)).collect())
    assert got == [("a", "B"), ("a", "B"), ("a", "B"), ("a", "b")]


def test_in_degrees_and_dead_ends(spark):
    edges = edges_df(spark, PAIRS)
    got = {r.page: (r.in_links, r.distinct_sources, r.has_out_links)
           for r in graph.link_in_degrees(edges).collect()}
    assert got["b"] == (2, 1, True)
    assert got["e"] == (1, 1, False)
    dead = {r.page: r.in_links for r in graph.dead_ends(edges, graph.pagerank(edges)).collect()}
    assert dead == {"e": 1, "Ünï": 1}


def test_nodes_are_sources_and_targets(spark):
    got = {r.page for r in graph.graph_nodes(edges_df(spark, PAIRS)).collect()}
    assert got == {"a", "b", "c", "d", "e", "Ünï"}


def test_hot_sources_are_split_without_changing_ranks(spark):
    # One source holding most links, plus a small ordinary graph.
    pairs = PAIRS + [("hub", f"t{i % 37}") for i in range(400)] + [("t1", "hub")]
    edges = edges_df(spark, pairs)
    graph_hot = graph.LinkGraph.build(edges, partitions=4, min_hot_links=1)
    assert "hub" in graph_hot.hot_sources
    graph_hot.release()
    split = {r.page: r.rank for r in graph.pagerank_steps(edges, 3, min_hot_links=1)[-1].collect()}
    plain = {r.page: r.rank for r in graph.pagerank_steps(edges, 3)[-1].collect()}
    expected = brute.pagerank(pairs, 3)[-1]
    assert split == pytest.approx(expected, rel=1e-12)
    assert plain == pytest.approx(expected, rel=1e-12)


def test_missing_pages(spark):
    edges = edges_df(spark, [("a", "B|label"), ("a", "B"), ("c", "B#x"), ("a", "a"), ("a", "A"), ("a", "#top")])
    titles = spark.createDataFrame([("a",), ("c",)], "page string")
    assert sorted(tuple(r) for r in graph.missing_pages(edges, titles).collect()) == [("A", 1, 1), ("B", 3, 2)]


def test_top_members_counts_each_page_once(spark):
    edges = edges_df(spark, [("a", "Category:X"), ("a", "Category:X|key"), ("b", " Category:X"), ("c", "Category:X"),
                             ("a", "category:X"), ("Category:X", "Category:Y")])
    ranks = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 3.0), ("Category:X", 2.0)], "page string, rank double")
    got = sorted(tuple(r) for r in graph.top_members(edges, ranks, k=2).collect())
    assert got == [("Category:X", 1, "c", 3.0), ("Category:X", 2, "a", 1.0), ("Category:Y", 1, "Category:X", 2.0)]


def test_steps_left_behind(spark, monkeypatch):
    dropped = []
    monkeypatch.setattr(graph._StepStore, "drop", lambda self, step: dropped.append(step))
    graph.pagerank(edges_df(spark, PAIRS), 3)
    assert dropped == [1, 2]


def test_contributions_of_hot_sources_are_spread(spark):
    # One source holds most links; some of its links repeat.
    rows = [("hub", f"page {i % 150}") for i in range(400)] + [("a", "b"), ("a", "b"), ("a", "hub")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    found = graph.rank_contributions(edges, min_hot_links=50)
    degree = {"hub": 400, "a": 3}
    assert sorted(map(tuple, found.collect())) == sorted((src, dst, 0.15 / degree[src]) for src, dst in rows)


def test_stored_steps_join_the_links_where_they_lie(spark):
    edges = spark.createDataFrame([(f"p{i % 50}", f"p{i * 7 % 60}") for i in range(300)], "src string, dst string")
    links = graph.LinkGraph.build(edges)
    store = graph._StepStore(spark, links.partitions)
    ranks = store.put(1, links.step(links.initial_ranks()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        step = links.step_with_previous(ranks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        store.forget()
        links.release()
    # The inflow by target is the only exchange; all others belong to the links, which are cached.
    assert step.split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1


def test_click_distances(spark):
    chain = [(f"p{i:02}", f"p{i + 1:02}") for i in range(12)]
    edges = edges_df(spark, PAIRS + chain + [("b", "p00"), ("a", "p00"), ("Ünï", "z"), ("c", "z"), ("e", "z")])
    got = {r.page: (r.clicks, r.via) for r in graph.click_distances(edges, "a").collect()}
    assert got == {"a": (0, None), "b": (1, "a"), "c": (1, "a"), "p00": (1, "a"), "e": (2, "c"), "Ünï": (2, "b"), "z": (2, "c"),
                   **{f"p{i:02}": (i + 1, f"p{i - 1:02}") for i in range(1, 13)}}
    assert graph.click_distances(edges, "A").isEmpty()
    assert [tuple(r) for r in graph.click_distances(edges_df(spark, [("s", "s")]), "s").collect()] == [("s", 0, None)]


def test_converging_steps_work_on_numbers(spark, monkeypatch):
    put, types = graph._StepStore.put, set()

    def seen(self, step, ranks):
        types.add(ranks.schema["page"].dataType.typeName())
        return put(self, step, ranks)

    monkeypatch.setattr(graph._StepStore, "put", seen)
    assert {r.page for r in graph.pagerank_until_converged(edges_df(spark, PAIRS), tolerance=0.01).collect()} == {"a", "b", "c", "d", "e", "Ünï"}
    assert types == {"long"}


def test_pages_never_share_a_number(spark):
    def number(page, salt):  # the first try gives all pages the same one
        return F.xxhash64(page) if salt else F.lit(7).cast("long")

    links, names = graph._numbered(edges_df(spark, PAIRS), number)
    numbers = {r.page: r.number for r in names.collect()}
    assert len(set(numbers.values())) == len(numbers) == 6
    assert sorted(map(tuple, links.collect())) == sorted((numbers[src], numbers[dst]) for src, dst in PAIRS)
