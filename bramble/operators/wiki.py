"""Wiki dump lines: validation, page extraction and link extraction.

Each dump line is one XML fragment holding a ``<title>`` and a ``<text>`` at any
depth. A line is wrapped in one root element and read as XML entirely inside the
JVM: a permissive ``from_xml`` flags lines that are not well-formed (unclosed
elements, undefined entities such as ``&nbsp;``, cut-off tags) without failing
the job, and ``xpath_string`` extracts the entity-decoded text content of the
first ``title`` and the first ``text`` element in document order, white space
kept exactly. The XPath calls sit behind the validity guard, so a broken line is
quarantined instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.functions.text import clean_title, is_blank
from bramble.operators.common import spread

# Root element wrapped around every line. A line that itself contains this
# element's end tag cannot be well-formed once wrapped, so it is rejected first.
WRAPPER = "bramble-line"

# One link: the shortest text between ``[[`` and ``]]`` that does not cross a
# line break (``.`` does not match line terminators).
LINK_PATTERN = r"\[\[(.*?)\]\]"

REASONS = ("blank", "malformed", "no_title", "no_text")


def _wrapped(line: Column) -> Column:
    return F.concat(F.lit(f"<{WRAPPER}>"), line, F.lit(f"</{WRAPPER}>"))


# U+0001 cannot occur in XML 1.0 character data, so it safely separates the parts of
# the single XPath result below.
_SEP = "\u0001"
# One XPath evaluation per line: presence of a title and a text element, then the
# string value of the first of each.
_PARTS_XPATH = ("concat(boolean(//title), ',', boolean(//text), '" + _SEP + "', (//title)[1], '"
                + _SEP + "', (//text)[1])")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason``, ``title`` and ``text`` columns to every dump line.

    ``reason`` is the first that applies of ``blank``, ``malformed``, ``no_title`` and
    ``no_text``, else null; ``title`` and ``text`` are null unless the line is valid.

    Each line is checked by one streaming XML read and, when well-formed, parsed into
    a DOM once: a single XPath expression returns both presence flags and both string
    values. The parse runs inside a one-row generator whose lambda binds each result,
    so later filters on ``reason`` cannot be pushed below it and re-run the parse.
    """
    lines = spread(lines)
    line = F.col(line_col)
    doc = _wrapped(line)
    corrupt = F.from_xml(doc, "_corrupt string",
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})["_corrupt"]
    blank = is_blank(line)
    well_formed = F.when(blank, F.lit(False)).otherwise(corrupt.isNull() & ~line.contains(f"</{WRAPPER}"))
    probe = F.transform(
        F.array(F.struct(blank.alias("b"), well_formed.alias("w"))),
        lambda s: F.struct(s["b"].alias("_blank"), s["w"].alias("_wf"),
                           F.when(s["w"], F.split(F.xpath_string(doc, F.lit(_PARTS_XPATH)), _SEP, 3))
                           .alias("_parts")))
    staged = lines.select("*", F.inline(probe))
    flags = F.col("_parts")[0]
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(~F.col("_wf"), F.lit("malformed"))
              .when(~flags.startswith("true"), F.lit("no_title"))
              .when(~flags.endswith("true"), F.lit("no_text")))
    valid = reason.isNull()
    return staged.select(*lines.columns, reason.alias("reason"),
                         F.when(valid, F.col("_parts")[1]).alias("title"),
                         F.when(valid, F.col("_parts")[2]).alias("text"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """One row per dump line: ``(line_id, valid, reason)``."""
    parsed = parse_lines(lines.select("line_id", "line"))
    return parsed.select("line_id", F.col("reason").isNull().alias("valid"), "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: ``(line_id, line, reason)`` for every line that cannot be parsed."""
    parsed = parse_lines(lines.select("line_id", "line"))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def extract_pages(lines: DataFrame) -> DataFrame:
    """Title and text of every valid dump line: ``(line_id, title, text)``.

    Repeated lines give repeated rows, each with its own ``line_id``.
    """
    parsed = parse_lines(lines.select("line_id", "line"))
    return parsed.where(F.col("reason").isNull()).select("line_id", "title", "text")


def extract_links(pages: DataFrame) -> DataFrame:
    """One directed edge ``(src, dst)`` per link occurrence in the page text.

    Source and target lose leading and trailing characters up to U+0020; empty
    targets are dropped. Case, pipes, sections and namespaces stay as written, and
    repeated links and self-links each give their own row.
    """
    return _edges(pages.select(clean_title("title").alias("title"), _targets().alias("targets")))


def _targets() -> Column:
    return F.regexp_extract_all("text", F.lit(LINK_PATTERN), 1)


def _edges(links: DataFrame) -> DataFrame:
    return (links.select(F.col("title").alias("src"), F.explode("targets").alias("raw"))
            .select("src", clean_title("raw").alias("dst"))
            .where(F.col("dst") != ""))


def page_links(lines: DataFrame) -> DataFrame:
    """``(line_id, reason, title, targets)``: what the link jobs need of every line.

    Small beside the page texts, so jobs that need more than the edges keep this and parse
    the dump once. ``title`` is trimmed; ``targets`` are as written, null on rejected lines.
    """
    return parse_lines(lines.select("line_id", "line")).select(
        "line_id", "reason", clean_title("title").alias("title"), _targets().alias("targets"))


def edges_from_page_links(links: DataFrame) -> DataFrame:
    """The edge list ``(src, dst)`` of the valid lines among ``page_links``."""
    return _edges(links.where(F.col("reason").isNull()))


def edges_from_lines(lines: DataFrame) -> DataFrame:
    """Dump lines straight to the edge list: parse, skip invalid lines, extract links."""
    return extract_links(extract_pages(lines))


def title_merges(lines: DataFrame) -> DataFrame:
    """Titles with two or more valid lines, whose links are merged into one page.

    ``(title, lines, identical_lines, first_line_id)``; ``identical_lines`` is the
    number of those lines that repeat another one's full text.
    """
    parsed = parse_lines(lines.select("line_id", "line"))
    valid = parsed.where(F.col("reason").isNull()).select(
        clean_title("title").alias("title"), "line_id", "line")
    # Collapse exact repeats first, keyed by title and a SHA-256 of the full line, so
    # only 32-byte digests (not page texts) are shuffled and a hot title's rows are
    # pre-aggregated before the per-title combine.
    per_text = valid.groupBy("title", F.sha2("line", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first"))
    per_title = per_text.groupBy("title").agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("_distinct"),
        F.min("_first").alias("first_line_id"))
    return (per_title.where(F.col("lines") >= 2)
            .select("title", F.col("lines").cast("bigint"),
                    (F.col("lines") - F.col("_distinct")).cast("bigint").alias("identical_lines"),
                    "first_line_id"))
