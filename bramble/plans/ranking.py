"""The link-ranking job: dump lines -> links -> fixed PageRank steps -> rank text file.

Every completed step is stored durably before the next starts, so a job that is
stopped (or loses executors) restarts from the last completed step and ends with
exactly the result of an uninterrupted run. The final ranks are written once as
``rank<TAB>page`` text lines in descending rank order; the stored steps are removed
after the final write succeeds.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.graph import BASE_RANK, DAMPING, INITIAL_RANK, LinkGraph
from bramble.operators.wiki import edges_from_page_links, page_links
from bramble.session import checkpoint_dir
from bramble.sources import fs
from bramble.sources.sinks import read_ranks_text, write_ranks_text

RANKS_SCHEMA = "page string, rank double"


@dataclass
class RankJobResult:
    output_path: str
    completed_steps: int
    finished: bool
    skipped_lines: int | None


def default_state_dir(spark: SparkSession, output_path: str) -> str:
    """Step storage for one output location, under the session's shared checkpoint folder."""
    key = hashlib.sha1(output_path.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/bramble-rank-steps/{key}"


def _step_path(state_dir: str, step: int) -> str:
    return f"{state_dir}/step={step}"


def _last_completed(spark: SparkSession, state_dir: str, iterations: int) -> int:
    done = 0
    for t in range(1, iterations + 1):
        if fs.is_committed(spark, _step_path(state_dir, t)):
            done = t
        else:
            break
    return done


def run_wiki_pagerank(spark: SparkSession, lines: DataFrame, output_path: str, iterations: int = 3,
                      damping: float = DAMPING, initial: float = INITIAL_RANK, base: float = BASE_RANK,
                      single_file: bool = False, state_dir: str | None = None,
                      stop_after: int | None = None) -> RankJobResult:
    """Rank every page of a wiki dump and write ``rank<TAB>page`` lines, best first.

    ``lines`` is ``(line_id, line)``. Lines that fail to parse are skipped and counted.
    ``stop_after`` ends the run right after that many steps (0 = before step 1), as a
    stop would; calling again with the same output location resumes.
    """
    if iterations < 1:
        raise ValueError("iterations must be >= 1")
    state_dir = state_dir or default_state_dir(spark, output_path)
    if fs.is_committed(spark, output_path):
        fs.remove_own(spark, state_dir)
        return RankJobResult(output_path, iterations, True, None)

    parsed = page_links(lines).cache()
    skipped = parsed.where(F.col("reason").isNotNull()).count()
    graph = LinkGraph.build(edges_from_page_links(parsed))

    done = _last_completed(spark, state_dir, iterations)
    if done:
        ranks = spark.read.schema(RANKS_SCHEMA).parquet(_step_path(state_dir, done))
    else:
        ranks = graph.initial_ranks(initial)
    if stop_after is not None and done >= stop_after:
        graph.release()
        parsed.unpersist()
        return RankJobResult(output_path, done, False, skipped)
    for t in range(done + 1, iterations + 1):
        graph.step(ranks, damping, base).write.mode("overwrite").parquet(_step_path(state_dir, t))
        ranks = spark.read.schema(RANKS_SCHEMA).parquet(_step_path(state_dir, t))
        done = t
        if stop_after is not None and t >= stop_after:
            graph.release()
            parsed.unpersist()
            return RankJobResult(output_path, done, False, skipped)

    write_ranks_text(ranks, output_path, single_file=single_file)
    graph.release()
    parsed.unpersist()
    fs.remove_own(spark, state_dir)
    return RankJobResult(output_path, iterations, True, skipped)


def read_job_output(spark: SparkSession, result: RankJobResult) -> DataFrame:
    """The written rank lines read back as ``(rank, page)``."""
    return read_ranks_text(spark, result.output_path)
