"""Personal data in texts, found with built-in Spark expressions only.

Regular expressions propose spans, validators confirm them (address parts up to 255,
Luhn, digit counts, the mod-97 rule of IBANs), and words close to a span move its
score. Positions are code points from the start of the text, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds whose confirmed spans are always reported, in the order used for ties.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds reported only from ``MIN_SCORE`` on, after the base kinds in order.
SCORED_KINDS = ("iban", "ssn")
KINDS = BASE_KINDS + SCORED_KINDS
MIN_SCORE = 0.5
#: How many characters before a span, and after it, are searched for context words.
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
#: So many neighbouring spans, of five characters or more each, fill the context of one.
NEAR_PIECES = 10
BLOCK = 512

# Possessive quantifiers keep every search linear, whatever the text holds. An email may
# only start where no longer local part could (or right after the previous match).
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Cheap searches that a text must pass before its costlier pattern is tried.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]",
         "iban": "[A-Z]{2}[0-9]{2}", "ssn": "[0-9]-[0-9]"}
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT_WORDS = {
    "email": r"(?i)\b(e-?mail|contact|write to)\b",
    "ip": r"(?i)\b(ip|address|host|server)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|payment)\b",
    "phone": r"(?i)\b(phone|tel|mobile|call|fax)\b",
    "iban": r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b",
    "ssn": r"(?i)\b(ssn|social security)\b",
}


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def mod97(iban: Column) -> Column:
    """An IBAN's check value: its first four characters moved behind, letters as 10 to 35, modulo 97."""
    compact = F.regexp_replace(iban, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char).cast("long")
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0).cast("long"), step)


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: p.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))
    if kind == "card":
        return (F.length(_digits(found)) <= 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    if kind == "iban":
        return mod97(found) == 1
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it, taken block by block: an array that grows is copied at every step."""
    def sums(part: Column) -> Column:
        grown = F.aggregate(part, F.array(F.lit(0)), lambda held, n: F.concat(held, F.array(F.element_at(held, -1) + n)))
        return F.slice(grown, 2, F.size(part))

    def joined(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, sums(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda block, end: F.transform(
            block, lambda n: n + end - F.element_at(block, -1))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
    return _bound(F.transform(starts, lambda at: sums(F.slice(numbers, at, BLOCK))), joined)


def _near(found: Column, gaps: Column, i: Column) -> Column:
    """The CONTEXT_CHARS characters before span ``i``, a line break, and as many after it.

    They are put together from the pieces around the span, since finding a place in the whole text takes longer the later it lies.
    """
    before = F.transform(F.sequence(i - NEAR_PIECES, i), lambda j: F.concat_ws(
        "", F.get(found, j - 1), F.right(F.get(gaps, j), F.lit(CONTEXT_CHARS))))
    after = F.transform(F.sequence(i + 1, i + NEAR_PIECES), lambda j: F.concat_ws(
        "", F.left(F.get(gaps, j), F.lit(CONTEXT_CHARS)), F.get(found, j)))
    return F.concat_ws("\n", F.right(F.array_join(before, ""), F.lit(CONTEXT_CHARS)), F.left(F.array_join(after, ""), F.lit(CONTEXT_CHARS)))


def _spans(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind: the pieces between matches give the matches' places."""
    def judged(parts: Column) -> Column:
        found, gaps = parts["found"], parts["gaps"]
        widths = F.transform(found, lambda f, i: F.length(F.get(gaps, i)) + F.length(f))
        placed = F.zip_with(found, _bound(widths, _running_sums), lambda f, end: F.struct(f.alias("found"), end.alias("end")))
        spans = F.filter(F.transform(placed, lambda s, i: F.struct(s["found"].alias("found"), s["end"].alias("end"), i.alias("i"))),
                         lambda s: _valid(kind, s["found"]))

        def scored(span: Column) -> Column:
            near = _near(found, gaps, span["i"]).rlike(CONTEXT_WORDS[kind])
            score = F.lit(SCORES[kind]) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
            return F.struct((span["end"] - F.length(span["found"])).alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                            span["end"].alias("end"), F.lit(kind).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))

        return F.when(F.size(found) > 0, F.transform(spans, scored)).otherwise(F.array())

    parts = F.struct(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("found"), F.split(text, PATTERNS[kind], -1).alias("gaps"))
    result = _bound(parts, judged)
    if kind in SCORED_KINDS:
        result = F.filter(result, lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(HINTS[kind]), result).otherwise(F.array())


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "entities") -> DataFrame:
    """Add ``into``: every span of personal data in each text, sorted by start.

    Each entry holds start, order (place of its kind in ``KINDS``), end, kind and score.
    A null or empty text has none; repeated rows each get their own result; other columns
    pass through, except one already called ``into``, which is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(into, F.array_sort(F.concat(*[_spans(kind, body) for kind in KINDS])))


def span_list(entities: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(entities, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
