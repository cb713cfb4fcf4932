"""Wiki link-ranking jobs over a folder of tables holding ``wiki_lines``.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write (quarantine, rank text, step storage) write under a fresh folder in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators import graph, search, wiki
from bramble.plans.ranking import read_job_output, run_wiki_pagerank
from bramble.session import stored, work_path
from bramble.sources.sinks import read_ranks_text, write_ranks_text
from bramble.sources.tables import read_wiki_lines


#: Words with accents, of several scripts, and in mixed case.
EXAMPLE_SEARCHES = ("naïve", "Ren SA", "東京 cor")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wiki.edges_from_lines(read_wiki_lines(spark, tables_dir))


def _stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edges as a table of their own, for jobs that read them more than once."""
    return stored(_edges(spark, tables_dir), "wiki-edges")


def wiki_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line with its position, nothing trimmed or dropped."""
    return read_wiki_lines(spark, tables_dir).select("line_id", "line")


def wiki_lines_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and reject reason of every line; rejected lines go to a quarantine table."""
    parsed = wiki.parse_lines(read_wiki_lines(spark, tables_dir))
    rejected = F.col("reason").isNotNull()
    checked = stored(parsed.select("line_id", F.when(rejected, F.col("line")).alias("line"), "reason"), "wiki-checked")
    stored(checked.where(rejected), "wiki-quarantine")
    return checked.select("line_id", F.col("reason").isNull().alias("valid"), "reason")


def wiki_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined lines with their reasons, read back from their stored table."""
    return stored(wiki.rejected_lines(read_wiki_lines(spark, tables_dir)), "wiki-quarantine")


def wiki_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wiki.extract_pages(read_wiki_lines(spark, tables_dir))


def wiki_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edges(spark, tables_dir)


def wiki_title_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wiki.title_merges(read_wiki_lines(spark, tables_dir))


def graph_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.adjacency(_edges(spark, tables_dir))


def graph_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.out_degrees(_edges(spark, tables_dir))


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_nodes(_stored_edges(spark, tables_dir))


def link_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.link_in_degrees(_stored_edges(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.rank_contributions(_stored_edges(spark, tables_dir))


def rank_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.rank_inflow(_edges(spark, tables_dir))


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(_edges(spark, tables_dir), iterations=1)


def pagerank_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(_edges(spark, tables_dir), iterations=3)


def pagerank_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.top_ranked(graph.pagerank(_edges(spark, tables_dir), iterations=3), k=100)


def pagerank_step_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank_series(_edges(spark, tables_dir), iterations=3)


def pagerank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank_until_converged(_edges(spark, tables_dir), tolerance=1e-6)


def pagerank_canonical_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(graph.canonical_targets(_edges(spark, tables_dir)), iterations=3)


def dead_end_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _stored_edges(spark, tables_dir)
    return graph.dead_ends(edges, graph.pagerank(edges, iterations=3))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = stored(wiki.page_links(read_wiki_lines(spark, tables_dir)), "page-links")
    valid = F.col("reason").isNull()
    return graph.graph_summary(links.select(valid.alias("valid")), links.where(valid), wiki.edges_from_page_links(links))


def wiki_missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that links name but the dump lacks, with how often and from how many pages they are wanted."""
    links = stored(wiki.page_links(read_wiki_lines(spark, tables_dir)), "page-links")
    titles = links.where(F.col("reason").isNull()).select(F.col("title").alias("page"))
    return graph.missing_pages(wiki.edges_from_page_links(links), titles)


def category_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-ranked pages of every category."""
    edges = _stored_edges(spark, tables_dir)
    return graph.top_members(edges, graph.pagerank(edges, iterations=3), k=10)


def wiki_click_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks each page is away from the topic overview, and over which page the way leads."""
    return graph.click_distances(graph.canonical_targets(_edges(spark, tables_dir)), "Category:Topics")


def wiki_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a word index of the dump and answer a few searches from it."""
    pages = stored(wiki.extract_pages(read_wiki_lines(spark, tables_dir)), "wiki-pages")
    ranks = graph.pagerank(graph.canonical_targets(wiki.extract_links(pages)), iterations=3)
    path = work_path(spark, "word-index")
    search.write_word_index(pages, ranks, path)
    return search.search(spark, path, EXAMPLE_SEARCHES)


def pagerank_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.rank_quantiles(graph.pagerank(_edges(spark, tables_dir), iterations=3))


def distinct_link_targets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct link targets (HyperLogLog++, relative error about 1%)."""
    return _edges(spark, tables_dir).agg(
        F.approx_count_distinct("dst", 0.01).cast("bigint").alias("targets"))


def ranks_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three-step ranks as rank text files and read the lines back."""
    ranks = graph.pagerank(_edges(spark, tables_dir), iterations=3)
    path = work_path(spark, "ranks-text")
    write_ranks_text(ranks, path)
    return read_ranks_text(spark, path)


def wiki_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ranking job, returning the written rank lines read back."""
    result = run_wiki_pagerank(spark, read_wiki_lines(spark, tables_dir), work_path(spark, "wiki-ranks"))
    return read_job_output(spark, result)


def wiki_pagerank_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job stopped after its first step and started again on the same output."""
    lines = read_wiki_lines(spark, tables_dir)
    output = work_path(spark, "wiki-ranks-resumed")
    run_wiki_pagerank(spark, lines, output, stop_after=1)
    result = run_wiki_pagerank(spark, lines, output)
    return read_job_output(spark, result)
