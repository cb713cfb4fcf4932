import os

import pytest

from bramble.operators import graph, wiki
from bramble.plans.ranking import read_job_output, run_wiki_pagerank
from bramble.sources.sinks import read_ranks_text, write_ranks_text
from test_wiki import FIXTURE_LINES, lines_df


def test_rank_text_round_trip_bit_for_bit(spark, scratch):
    ranks = spark.createDataFrame([("a\tb", 0.1 + 0.2), ("é", 1e-300), ("c", 123456789.123456789), ("d", 0.15)],
                                  "page string, rank double")
    for single in (False, True):
        path = os.path.join(scratch, f"ranks-{single}")
        write_ranks_text(ranks, path, single_file=single)
        back = {r.page: r.rank for r in read_ranks_text(spark, path).collect()}
        assert back == {r.page: r.rank for r in ranks.collect()}
        files = [f for f in os.listdir(path) if f.startswith("part-")]
        if single:
            assert len(files) == 1
            with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
                values = [float(line.split("\t", 1)[0]) for line in fh]
            assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_resume_after_any_step_matches_uninterrupted(spark, scratch, stop_after):
    lines = lines_df(spark, FIXTURE_LINES)
    reference = {r.page: r.rank for r in graph.pagerank(wiki.edges_from_lines(lines)).collect()}
    out = os.path.join(scratch, "ranks")
    state = os.path.join(scratch, "steps")
    first = run_wiki_pagerank(spark, lines, out, state_dir=state, stop_after=stop_after)
    assert not first.finished and first.completed_steps == stop_after
    result = run_wiki_pagerank(spark, lines, out, state_dir=state)
    assert result.finished
    got = {r.page: r.rank for r in read_job_output(spark, result).collect()}
    assert got == pytest.approx(reference, rel=1e-12)
    assert not os.path.exists(state)


def test_job_counts_skipped_lines(spark, scratch):
    # The blank and unclosed lines below are made up for this test.
    lines = lines_df(spark, FIXTURE_LINES + ["", "<title>x</title><text>unclosed"])
    result = run_wiki_pagerank(spark, lines, os.path.join(scratch, "r"), state_dir=os.path.join(scratch, "s"))
    assert result.skipped_lines == 2


def test_rank_lines_keep_titles_with_line_breaks(spark, scratch):
    rows = [(2.0, "A\nB"), (1.0, "C\r\nD\tE")]
    write_ranks_text(spark.createDataFrame(rows, "rank double, page string"), f"{scratch}/ranks")
    assert sorted(tuple(r) for r in read_ranks_text(spark, f"{scratch}/ranks").collect()) == sorted(rows)
