"""Link graph aggregates and synchronous PageRank.

Ranks follow the project's definition: every node starts at ``initial`` (0.15), and
each step gives ``r_t(v) = base + damping * sum(r_{t-1}(u) / deg(u))`` over every
link occurrence ``u -> v``, with ``base = 0.15`` and ``damping = 0.85``. Ranks are
not divided by the node count, and rank reaching a node without out-links is not
passed on. Nodes are all sources and all targets.

Execution plan: repeated links are folded once into weighted distinct edges
``(src, dst, weight = occurrences / deg(src))``, hash-partitioned by ``src`` and
persisted; the node list is hash-partitioned by ``page`` with the same partition
count. A step then joins ranks (partitioned by page) to the edges without moving
the edges, and its only shuffle is the partially aggregated inflow by ``dst``, so
heavily linked targets are combined map-side before the exchange.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.operators.common import collect_bounded
from bramble.session import stored, work_path
from bramble.sources import fs

INITIAL_RANK = 0.15
DAMPING = 0.85
BASE_RANK = 0.15


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(page, out_degree)``: link occurrences per source, repeats and self-links included."""
    return edges.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("out_degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """``(page, links, out_degree)``: each source's targets, repeats kept, sorted by code point.

    Lines sharing a title are merged. The list is the requested output, so one page's
    links are gathered in one task; a page's list is bounded by its own text.
    """
    return edges.groupBy(F.col("src").alias("page")).agg(
        F.sort_array(F.collect_list("dst")).alias("links"),
        F.count(F.lit(1)).alias("out_degree"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """``(page)``: every distinct string that is a source or a target."""
    return (edges.select(F.col("src").alias("page"))
            .union(edges.select(F.col("dst").alias("page")))
            .distinct())


def link_in_degrees(edges: DataFrame) -> DataFrame:
    """``(page, in_links, distinct_sources, has_out_links)`` per distinct target.

    Counting runs in two aggregation levels, first by ``(dst, src)`` and then by ``dst``,
    so a heavily linked target is spread over many tasks before its final combine.
    """
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    per_dst = pairs.groupBy(F.col("dst").alias("page")).agg(
        F.sum("_n").cast("bigint").alias("in_links"),
        F.count(F.lit(1)).alias("distinct_sources"))
    sources = pairs.select(F.col("src").alias("page")).distinct().withColumn("_src", F.lit(True))
    return (per_dst.join(sources, "page", "left")
            .select("page", "in_links", "distinct_sources",
                    F.coalesce("_src", F.lit(False)).alias("has_out_links")))


def rank_contributions(edges: DataFrame, initial: float = INITIAL_RANK, min_hot_links: int = 10_000) -> DataFrame:
    """``(src, dst, contribution)``: the starting rank split evenly over each source's links.

    One row per edge row, so repeated links give repeated rows. The links of sources that hold a
    large share of all links meet their degree in many tasks, dealt out by target. ``edges`` is
    read twice; store it first if it is costly to compute.
    """
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degrees = stored(edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")), "link-degrees")
    hot = F.col("src").isin(_hot_sources(degrees, "_deg", n, min_hot_links))
    shares = degrees.select("src", "_deg", F.explode(
        F.when(hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))).alias("_share"))
    dealt = edges.withColumn("_share", F.when(hot, F.pmod(F.xxhash64("dst"), F.lit(n)).cast("int")).otherwise(0))
    return (dealt.join(shares, ["src", "_share"])
            .select("src", "dst", (F.lit(initial) / F.col("_deg")).alias("contribution")))


def _hot_sources(degrees: DataFrame, count: str, partitions: int, least: int) -> list[str]:
    """Sources with more than ``least`` links and more than a quarter of an even partition's share of all links.

    There are always fewer than four times as many of them as partitions.
    """
    total = degrees.agg(F.sum(count)).first()[0] or 0
    found = degrees.where(F.col(count) > max(least, total // (4 * partitions))).select("src")
    return sorted(row["src"] for row in collect_bounded(found, 4 * partitions, "hot sources"))


def rank_inflow(edges: DataFrame, initial: float = INITIAL_RANK) -> DataFrame:
    """``(page, inflow)``: first-step rank flowing into every node, 0.0 without in-links."""
    graph = LinkGraph.build(edges)
    inflow = graph.inflow(graph.initial_ranks(initial))
    found = stored(graph.nodes.join(inflow, "page", "left").select(
        "page", F.coalesce("inflow", F.lit(0.0)).alias("inflow")), "rank-inflow")
    graph.release()
    return found


@dataclass
class LinkGraph:
    """Loop-invariant inputs of PageRank, partitioned once and persisted.

    ``weighted``: ``(src, dst, weight)`` with one row per distinct link, partitioned by
    src, for ordinary sources. ``hot``: the links of sources that alone hold a large
    share of all links, spread by target instead; ``hot_sources`` names them.
    ``nodes``: ``(page)`` with every source and target, partitioned by page.

    A step joins ranks (partitioned by page) to ``weighted`` without moving it. Hot
    sources would otherwise put their whole out-list into one task every step; their
    links are joined instead to a broadcast of just their ranks. A source is hot when
    it has more than ``max(min_hot_links, links / (4 * partitions))`` distinct links,
    so there are always fewer than ``4 * partitions`` of them and the broadcast stays
    that small.
    """

    weighted: DataFrame
    nodes: DataFrame
    partitions: int
    hot: DataFrame | None = None
    hot_sources: tuple = ()
    _cached: tuple = ()

    @classmethod
    def build(cls, edges: DataFrame, partitions: int | None = None,
              min_hot_links: int = 10_000) -> "LinkGraph":
        spark = edges.sparkSession
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Distinct links feed the weighted edges, the hot-source test and the node
        # list; keeping them means the edge list is computed once.
        links = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_mult"))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        degree = links.groupBy("src").agg(F.sum("_mult").alias("_deg"), F.count(F.lit(1)).alias("_links"))
        nodes = (links.select(F.col("src").alias("page"))
                 .union(links.select(F.col("dst").alias("page")))
                 .distinct().repartition(n, "page"))
        hot_sources = tuple(_hot_sources(degree, "_links", n, min_hot_links))
        is_hot = F.col("src").isin(list(hot_sources))
        columns = ["src", "dst", (F.col("_mult") / F.col("_deg")).alias("weight")]
        weighted = links.where(~is_hot).join(degree.where(~is_hot), "src").select(*columns).repartition(n, "src").sortWithinPartitions("src")
        cached = [weighted.persist(StorageLevel.MEMORY_AND_DISK), nodes.persist(StorageLevel.MEMORY_AND_DISK)]
        hot = None
        if hot_sources:
            # Split off before the join with the degrees, so that no task gets a hot source's whole out-list.
            hot = links.where(is_hot).join(F.broadcast(degree.where(is_hot)), "src").select(*columns).repartition(n, "dst")
            cached.append(hot.persist(StorageLevel.MEMORY_AND_DISK))
        for df in cached:
            df.count()
        links.unpersist()
        return cls(weighted=cached[0], nodes=cached[1], partitions=n, hot=hot,
                   hot_sources=hot_sources, _cached=tuple(cached))

    def initial_ranks(self, initial: float = INITIAL_RANK) -> DataFrame:
        return self.nodes.select("page", F.lit(initial).alias("rank"))

    def inflow(self, ranks: DataFrame) -> DataFrame:
        """``(page, inflow)`` for every node that receives at least one link."""
        source_ranks = ranks.select(F.col("page").alias("src"), "rank")
        contributions = (self.weighted.join(source_ranks, "src")
                         .select("dst", (F.col("rank") * F.col("weight")).alias("c")))
        if self.hot is not None:
            hot_ranks = source_ranks.where(F.col("src").isin(list(self.hot_sources)))
            contributions = contributions.unionByName(
                self.hot.join(F.broadcast(hot_ranks), "src")
                .select("dst", (F.col("rank") * F.col("weight")).alias("c")))
        return contributions.groupBy(F.col("dst").alias("page")).agg(F.sum("c").alias("inflow"))

    def step(self, ranks: DataFrame, damping: float = DAMPING, base: float = BASE_RANK) -> DataFrame:
        """One synchronous step over all nodes: ``(page, rank)`` with ``base + damping * inflow``."""
        return self.step_with_previous(ranks, damping, base).select("page", "rank")

    def step_with_previous(self, ranks: DataFrame, damping: float = DAMPING, base: float = BASE_RANK) -> DataFrame:
        """``(page, rank, previous)``: a step beside the ranks it started from, which name every node."""
        rank = F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        return ranks.join(self.inflow(ranks), "page", "left").select("page", rank.alias("rank"), F.col("rank").alias("previous"))

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


class _StepStore:
    """Rank vectors of one loop, written as Parquet tables under the shared checkpoint folder.

    Each finished step is written and read back before the next starts. That cuts the
    lineage (planning time stays flat over any number of steps), a lost executor
    costs one step rather than the whole loop, and the plan restarts from file
    statistics. A checkpointed DataFrame would instead keep the size estimate of the
    plan it came from, and joining each step with the previous one multiplies those
    estimates, so their size grows without bound.
    """

    def __init__(self, spark: SparkSession, partitions: int):
        self.spark = spark
        self.root = work_path(spark, "rank-steps")
        self.partitions = partitions
        self.tables: dict[int, str] = {}

    def path(self, step: int) -> str:
        return f"{self.root}/step={step}"

    def put(self, step: int, ranks: DataFrame) -> DataFrame:
        """Store a step in buckets by page, so that the next one joins it to the links where it lies."""
        self.tables[step] = f"rank_step_{uuid.uuid4().hex}"
        ranks.write.bucketBy(self.partitions, "page").option("path", self.path(step)).saveAsTable(self.tables[step])
        return self.spark.table(self.tables[step])

    def plain(self, step: int) -> DataFrame:
        """A stored step as a plain table that doesn't need its name in the catalog."""
        return self.spark.read.schema(self.spark.table(self.tables[step]).schema).parquet(self.path(step))

    def drop(self, step: int) -> None:
        self.forget(step)
        fs.remove_own(self.spark, self.path(step))

    def forget(self, *steps: int) -> None:
        """Take steps out of the catalog; their files stay."""
        for step in steps or list(self.tables):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.tables.pop(step)}")


def pagerank_steps(edges: DataFrame, iterations: int = 3, damping: float = DAMPING,
                   initial: float = INITIAL_RANK, base: float = BASE_RANK,
                   min_hot_links: int = 10_000, keep_all: bool = True) -> list[DataFrame]:
    """Ranks after each of ``iterations`` synchronous steps, as a list of ``(page, rank)``.

    Every step's ranks are stored before the next step starts. Without ``keep_all`` only
    the last step's ranks stay, and only they are returned.
    """
    if iterations < 1:
        raise ValueError("iterations must be >= 1")
    graph = LinkGraph.build(edges, min_hot_links=min_hot_links)
    store = _StepStore(edges.sparkSession, graph.partitions)
    ranks = graph.initial_ranks(initial)
    out = []
    for t in range(1, iterations + 1):
        ranks = store.put(t, graph.step(ranks, damping, base))
        if not keep_all and t > 1:
            store.drop(t - 1)
            out.clear()
        out.append(store.plain(t))
    store.forget()
    graph.release()
    return out


def pagerank(edges: DataFrame, iterations: int = 3, damping: float = DAMPING,
             initial: float = INITIAL_RANK, base: float = BASE_RANK) -> DataFrame:
    """``(page, rank)`` after a fixed number of synchronous steps (default 3)."""
    return pagerank_steps(edges, iterations, damping, initial, base, keep_all=False)[-1]


def pagerank_series(edges: DataFrame, iterations: int = 3, damping: float = DAMPING,
                    initial: float = INITIAL_RANK) -> DataFrame:
    """``(page, step, rank)`` for every node and every step 1..iterations."""
    steps = pagerank_steps(edges, iterations, damping, initial)
    series = None
    for t, ranks in enumerate(steps, start=1):
        part = ranks.select("page", F.lit(t).alias("step"), "rank")
        series = part if series is None else series.unionByName(part)
    return series


def pagerank_until_converged(edges: DataFrame, tolerance: float = 1e-6, damping: float = DAMPING,
                             initial: float = INITIAL_RANK, base: float = BASE_RANK,
                             max_steps: int = 10_000) -> DataFrame:
    """``(page, rank, steps)``: repeat steps until every node moves by at most
    ``tolerance * r_t`` in one step.

    Each step starts from the previous rank vector and is stored with a per-node
    ``moved`` flag; the convergence test is a filtered scan of the stored step that
    stops at the first moved node. Steps older than the previous one are removed.

    The steps work on numbers instead of names, which are put back at the end.
    """
    links, names = _numbered(stored(edges, "links"))
    graph = LinkGraph.build(links)
    store = _StepStore(edges.sparkSession, graph.partitions)
    prev = graph.initial_ranks(initial)
    for t in range(1, max_steps + 1):
        moved = F.abs(F.col("rank") - F.col("previous")) > F.lit(tolerance) * F.col("rank")
        ranks = store.put(t, graph.step_with_previous(prev, damping, base).select("page", "rank", moved.alias("moved")))
        if t > 1:
            store.drop(t - 1)
        prev = ranks.select("page", "rank")
        if ranks.where("moved").limit(1).count() == 0:
            found = names.join(store.plain(t).withColumnRenamed("page", "number"), "number").select("page", "rank", F.lit(t).alias("steps"))
            store.forget()
            graph.release()
            return found
    graph.release()
    raise RuntimeError(f"ranks did not converge within {max_steps} steps")


def _number(page: Column, salt: int) -> Column:
    return F.xxhash64(page, F.lit(salt))


def _numbered(edges: DataFrame, number: Callable[[Column, int], Column] = _number) -> tuple[DataFrame, DataFrame]:
    """The edges with a number in place of each page, and every page beside its number (``page``, ``number``).

    Numbers are hashes, so no edge has to look its pages up. Should two pages get the same one, all are hashed anew.
    """
    pages = stored(graph_nodes(edges), "pages")
    for salt in count():
        names = pages.select("page", number(F.col("page"), salt).alias("number"))
        if names.groupBy("number").count().where("count > 1").isEmpty():
            return edges.select(number(F.col("src"), salt).alias("src"), number(F.col("dst"), salt).alias("dst")), names


def canonical_targets(edges: DataFrame) -> DataFrame:
    """Fold piped and section links onto the page they name.

    Each target is cut before its first ``|``, then before its first ``#``, then
    trimmed of characters up to U+0020; edges whose target becomes empty are dropped.
    Sources and case are left as they are.
    """
    from bramble.functions.text import clean_title

    cut = F.substring_index(F.substring_index("dst", "|", 1), "#", 1)
    return (edges.select("src", clean_title(cut).alias("dst"))
            .where(F.col("dst") != ""))


def click_distances(edges: DataFrame, start: str) -> DataFrame:
    """``(page, clicks, via)``: the fewest links that lead from ``start`` to each page that can be reached.

    ``via`` is the first page, in code point order, that links to this one from one click nearer;
    ``start`` has none. Without a link from or to ``start`` there are no rows.

    Each round follows the links of the pages found last and is stored before the next, so a
    lost executor costs one round. A page's links are followed once in the whole search.
    """
    spark = edges.sparkSession
    links = stored(edges.where(F.col("src") != F.col("dst")).distinct(), "links")
    root = work_path(spark, "click-distances")
    schema = "page string, via string, clicks int"
    # A start page with nothing but links to itself is a page of the graph too.
    found = edges.where((F.col("src") == start) | (F.col("dst") == start)).limit(1).select(
        F.lit(start).alias("page"), F.lit(None).cast("string").alias("via"))
    clicks = 0
    while True:
        found.write.parquet(f"{root}/clicks={clicks}")
        seen = spark.read.schema(schema).option("basePath", root).parquet(f"{root}/clicks=*")
        newest = spark.read.schema("page string, via string").parquet(f"{root}/clicks={clicks}")
        if newest.isEmpty():
            return seen.select("page", "clicks", "via")
        reached = links.join(newest.select(F.col("page").alias("src")), "src").groupBy(F.col("dst").alias("page")).agg(F.min("src").alias("via"))
        found = reached.join(seen.select("page"), "page", "left_anti")
        clicks += 1


def dead_ends(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(page, in_links, rank)`` for nodes that receive links but link nowhere."""
    sources = edges.select(F.col("src").alias("page")).distinct()
    targets = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_links"))
    return (targets.join(sources, "page", "left_anti")
            .join(ranks, "page")
            .select("page", "in_links", "rank"))


def missing_pages(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """``(page, in_links, distinct_sources)``: linked pages that no ``titles`` row (``page``) names.

    Links are folded onto the page they name first; counting runs by pair, then by page.
    """
    pairs = canonical_targets(edges).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    wanted = pairs.groupBy(F.col("dst").alias("page")).agg(
        F.sum("_n").alias("in_links"), F.count(F.lit(1)).alias("distinct_sources"))
    return wanted.join(titles, "page", "left_anti")


def top_members(edges: DataFrame, ranks: DataFrame, prefix: str = "Category:", k: int = 10) -> DataFrame:
    """``(category, position, page, rank)``: the ``k`` best pages that link to each page named ``prefix…``.

    Spark keeps each partition's best ``k`` before it gathers a category.
    """
    members = canonical_targets(edges).where(F.col("dst").startswith(prefix)).distinct()
    best = Window.partitionBy("category").orderBy(F.desc("_r"), F.asc("page"))
    return (members.select(F.col("dst").alias("category"), F.col("src").alias("page")).join(ranks, "page")
            .withColumn("_r", rounded("rank", 9)).withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= k).select("category", "position", "page", "rank"))


def rounded(rank: str, significant_digits: int) -> Column:
    """A rank as it is compared: with this many significant digits."""
    return F.format_string(f"%.{significant_digits - 1}e", rank).cast("double")


def top_ranked(ranks: DataFrame, k: int = 100, significant_digits: int = 9) -> DataFrame:
    """``(position, rank, page)``: the ``k`` best nodes.

    Ordered by rank rounded to ``significant_digits`` significant digits, descending,
    then by page in code point order; ``rank`` is the unrounded value. Spark plans
    this as a per-partition top-k followed by one merge of ``k`` rows per partition.
    """
    top = ranks.withColumn("_r", rounded("rank", significant_digits)).orderBy(F.desc("_r"), F.asc("page")).limit(k)
    window = Window.orderBy(F.desc("_r"), F.asc("page"))
    return top.select(F.row_number().over(window).cast("int").alias("position"), "rank", "page")


def rank_quantiles(ranks: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                   accuracy: int = 10_000) -> DataFrame:
    """``(q, rank)`` approximate quantiles, one pass, no sort of all nodes.

    ``accuracy`` 10000 keeps the position error within 1/10000 of the node count.
    """
    qs = list(quantiles)
    approx = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("_qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_qs").alias("rank"))
    return approx.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("rank").cast("double"))


def graph_summary(lines_validated: DataFrame, pages: DataFrame, edges: DataFrame) -> DataFrame:
    """One-row health summary of the dump and its link graph.

    ``lines``, ``valid_lines``, ``titles`` (distinct trimmed titles of valid lines),
    ``edges``, ``distinct_edges``, ``self_links``, ``nodes`` and ``dead_ends``. Each
    figure comes from its own aggregate; the partial rows are unioned and summed.
    """
    from bramble.functions.text import clean_title

    names = ["lines", "valid_lines", "titles", "edges", "distinct_edges", "self_links",
             "nodes", "dead_ends"]

    def row(df: DataFrame, **values) -> DataFrame:
        return df.select(*[(values[n] if n in values else F.lit(0)).cast("bigint").alias(n)
                           for n in names])

    line_stats = row(lines_validated.agg(F.count(F.lit(1)).alias("a"), F.count_if("valid").alias("b")),
                     lines=F.col("a"), valid_lines=F.col("b"))
    titles = row(pages.select(clean_title("title").alias("t")).distinct().agg(F.count(F.lit(1)).alias("a")),
                 titles=F.col("a"))
    pair_counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n"))
    edge_stats = row(pair_counts.agg(
        F.sum("_n").alias("a"), F.count(F.lit(1)).alias("b"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("_n"))).alias("c")),
        edges=F.coalesce("a", F.lit(0)), distinct_edges=F.col("b"), self_links=F.coalesce("c", F.lit(0)))
    roles = (edges.select(F.col("src").alias("page"), F.lit(1).alias("_s"), F.lit(0).alias("_d"))
             .union(edges.select(F.col("dst").alias("page"), F.lit(0).alias("_s"), F.lit(1).alias("_d")))
             .groupBy("page").agg(F.max("_s").alias("_s"), F.max("_d").alias("_d")))
    node_stats = row(roles.agg(F.count(F.lit(1)).alias("a"),
                               F.count_if((F.col("_d") == 1) & (F.col("_s") == 0)).alias("b")),
                     nodes=F.col("a"), dead_ends=F.col("b"))
    parts = line_stats.unionByName(titles).unionByName(edge_stats).unionByName(node_stats)
    return parts.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
