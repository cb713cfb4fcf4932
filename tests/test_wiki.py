import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from bramble.operators import graph, wiki
from bramble.plans import wiki_jobs

# Small dump with known ranks: duplicate and self links, a nested <text>, an entity,
# a target without a page, a page without links, and a title spread over two lines.
FIXTURE_LINES = [
    "<title>A</title><text>[[B]] [[C]] [[B]]</text>",
    "<title>B</title><rev><text>[[C]] and [[A|alias]]</text></rev>",
    "<title>C</title><text>[[A]] [[C]] [[R&amp;D]]</text>",
    "<title>D</title><text>[[A]]</text>",
    "<title>E</title><text>no links</text>",
    "<title>D</title><text>[[F]]</text>",
    "<title>F</title><text>stub</text>",
]

EXPECTED_STEPS = {
    "C": (0.29875, 0.407125, 0.475361111),
    "A": (0.25625, 0.298395833, 0.329102083),
    "B": (0.235, 0.295208333, 0.319090972),
    "A|alias": (0.21375, 0.249875, 0.275463542),
    "R&D": (0.1925, 0.234645833, 0.265352083),
    "F": (0.21375, 0.21375, 0.21375),
    "D": (0.15, 0.15, 0.15),
}


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_fixture_ranks_each_step(spark):
    edges = wiki.edges_from_lines(lines_df(spark, FIXTURE_LINES))
    assert edges.count() == 10
    series = {(r.page, r.step): r.rank for r in graph.pagerank_series(edges, 3).collect()}
    assert {p for p, _ in series} == set(EXPECTED_STEPS)
    for page, values in EXPECTED_STEPS.items():
        for step, value in enumerate(values, start=1):
            assert series[(page, step)] == pytest.approx(value, abs=1e-9)


def test_out_degrees_and_adjacency(spark):
    edges = wiki.edges_from_lines(lines_df(spark, FIXTURE_LINES))
    degrees = {r.page: r.out_degree for r in graph.out_degrees(edges).collect()}
    assert degrees == {"A": 3, "B": 2, "C": 3, "D": 2}
    adj = {r.page: list(r.links) for r in graph.adjacency(edges).collect()}
    assert adj["A"] == ["B", "B", "C"]
    assert adj["D"] == ["A", "F"]


def test_link_extraction_edge_cases(spark):
    lines = [
        "<title>P</title><text>[[File:a|see [[B]] x]]</text>",
        "<title>Q</title><text>[[a&#10;b]]</text>",
        "<title> R\t</title><text>[[ C ]] [[]] [[C#]] [[\t]]</text>",
        "<title>S</title><text>first [[X]]</text><text>second [[Y]]</text>",
    ]
    got = sorted((r.src, r.dst) for r in wiki.edges_from_lines(lines_df(spark, lines)).collect())
    assert got == [("P", "File:a|see [[B"), ("R", "C"), ("R", "C#"), ("S", "X")]


def test_validation_reasons(spark):
    # Deliberately broken dump lines, made up for this test.
    lines = [
        "<title>ok</title><text>fine</text>",
        "",
        " \t ",
        "<title>X</title><text>unclosed [[B]]",
        "<title>X</title><text>a&nbsp;b</text>",
        "<title>X</ti",
        "<text>no title</text>",
        "<title>no text</title>",
        f"<title>X</title><text>a</text></{wiki.WRAPPER}><{wiki.WRAPPER}>",
    ]
    got = {r.line_id: r.reason for r in wiki.validate_lines(lines_df(spark, lines)).collect()}
    assert got == {0: None, 1: "blank", 2: "blank", 3: "malformed", 4: "malformed", 5: "malformed",
                   6: "no_title", 7: "no_text", 8: "malformed"}


def test_pages_keep_white_space_and_decode(spark):
    lines = ["<page><title> T </title><revision><text>a &lt; b &#233; \t</text></revision></page>"]
    row = wiki.extract_pages(lines_df(spark, lines)).first()
    assert row.title == " T "
    assert row.text == "a < b é \t"


def test_title_merges(spark):
    lines = FIXTURE_LINES + ["<title>A</title><text>[[B]] [[C]] [[B]]</text>", " <title>A </title><text>x</text>"]
    got = {r.title: (r.lines, r.identical_lines, r.first_line_id)
           for r in wiki.title_merges(lines_df(spark, lines)).collect()}
    assert got == {"A": (3, 1, 0), "D": (2, 0, 3)}


def test_against_brute_force_on_odd_tables(spark, odd_tables):
    pdf = pd.read_parquet(f"{odd_tables}/wiki_lines.parquet")
    expected_reasons = {r.line_id: brute.parse(r.line)[0] for r in pdf.itertuples()}
    got_reasons = {r.line_id: r.reason for r in wiki.validate_lines(wiki_jobs.wiki_lines_scan(spark, odd_tables)).collect()}
    assert got_reasons == expected_reasons
    expected_edges = brute.edges(pdf.line)
    got_edges = [(r.src, r.dst) for r in wiki_jobs.wiki_links(spark, odd_tables).collect()]
    assert sorted(got_edges) == sorted(expected_edges)
    expected = brute.pagerank(expected_edges)[-1]
    got = {r.page: r.rank for r in wiki_jobs.pagerank_ranks(spark, odd_tables).collect()}
    assert got.keys() == expected.keys()
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, rel=1e-12)


def test_scan_keeps_every_line(spark, odd_tables):
    pdf = pd.read_parquet(f"{odd_tables}/wiki_lines.parquet")
    got = wiki_jobs.wiki_lines_scan(spark, odd_tables).toPandas()
    assert len(got) == len(pdf)
    assert dict(zip(got.line_id, got.line)) == dict(zip(pdf.line_id, pdf.line))


def test_graph_summary_matches_parts(spark):
    lines = lines_df(spark, FIXTURE_LINES + ["", "<title>Z</title><text>[[Z]]</text>"])
    parsed = wiki.parse_lines(lines)
    summary = graph.graph_summary(parsed.select(F.col("reason").isNull().alias("valid")),
                                  parsed.where("reason is null"),
                                  wiki.extract_links(parsed.where("reason is null"))).first()
    assert summary.asDict() == {"lines": 9, "valid_lines": 8, "titles": 7, "edges": 11,
                                "distinct_edges": 10, "self_links": 2, "nodes": 8, "dead_ends": 3}


def test_graph_reports_against_brute_force(spark, odd_tables):
    from collections import Counter

    pdf = pd.read_parquet(f"{odd_tables}/wiki_lines.parquet")
    parsed = [brute.parse(line) for line in pdf.line]
    edges = brute.edges(pdf.line)
    sources = {s for s, _ in edges}
    targets = Counter(d for _, d in edges)
    nodes = sources | set(targets)

    summary = wiki_jobs.graph_summary(spark, odd_tables).first().asDict()
    assert summary == {
        "lines": len(pdf), "valid_lines": sum(p[0] is None for p in parsed),
        "titles": len({brute.strip_control(p[1]) for p in parsed if p[0] is None}),
        "edges": len(edges), "distinct_edges": len(set(edges)),
        "self_links": sum(s == d for s, d in edges), "nodes": len(nodes),
        "dead_ends": len(set(targets) - sources)}

    in_deg = {r.page: (r.in_links, r.distinct_sources, r.has_out_links)
              for r in wiki_jobs.link_in_degrees(spark, odd_tables).collect()}
    assert in_deg == {d: (n, len({s for s, t in edges if t == d}), d in sources) for d, n in targets.items()}

    ranks = brute.pagerank(edges)[-1]
    dead = {r.page: (r.in_links, r.rank) for r in wiki_jobs.dead_end_pages(spark, odd_tables).collect()}
    assert dead.keys() == set(targets) - sources
    assert all(dead[p][0] == targets[p] and dead[p][1] == pytest.approx(ranks[p], rel=1e-12) for p in dead)

    adjacency = {r.page: list(r.links) for r in wiki_jobs.graph_adjacency(spark, odd_tables).collect()}
    expected_adj = {}
    for s, d in edges:
        expected_adj.setdefault(s, []).append(d)
    assert adjacency == {s: sorted(v) for s, v in expected_adj.items()}

    def canonical(d):
        return brute.strip_control(d.split("|", 1)[0].split("#", 1)[0])

    folded = [(s, canonical(d)) for s, d in edges if canonical(d)]
    expected_canonical = brute.pagerank(folded)[-1]
    got_canonical = {r.page: r.rank for r in wiki_jobs.pagerank_canonical_targets(spark, odd_tables).collect()}
    assert got_canonical == pytest.approx(expected_canonical, rel=1e-12)

    ordered = sorted(ranks.values())
    for r in wiki_jobs.pagerank_rank_quantiles(spark, odd_tables).collect():
        lo = sum(v < r.rank for v in ordered)
        hi = sum(v <= r.rank for v in ordered)
        assert lo - 0.01 * len(ordered) <= r.q * len(ordered) <= hi + 0.01 * len(ordered)

    approx = wiki_jobs.distinct_link_targets_approx(spark, odd_tables).first().targets
    assert abs(approx - len(targets)) <= 0.05 * len(targets)


def test_merges_and_top100_against_brute_force(spark, odd_tables):
    pdf = pd.read_parquet(f"{odd_tables}/wiki_lines.parquet")
    by_title = {}
    for r in pdf.itertuples():
        reason, title, _ = brute.parse(r.line)
        if reason is None:
            by_title.setdefault(brute.strip_control(title), []).append((r.line_id, r.line))
    expected = {t: (len(v), len(v) - len({line for _, line in v}), min(i for i, _ in v))
                for t, v in by_title.items() if len(v) >= 2}
    got = {r.title: (r.lines, r.identical_lines, r.first_line_id)
           for r in wiki_jobs.wiki_title_merges(spark, odd_tables).collect()}
    assert got == expected

    ranks = brute.pagerank(brute.edges(pdf.line))[-1]
    order = sorted(ranks, key=lambda p: (-float(f"{ranks[p]:.8e}"), p.encode("utf-8")))[:100]
    top = wiki_jobs.pagerank_top100(spark, odd_tables).collect()
    assert [r.position for r in top] == list(range(1, len(order) + 1))
    assert [r.page for r in top] == order
