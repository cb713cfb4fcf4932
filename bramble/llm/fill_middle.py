"""Fill-in-the-middle training texts by a piece table.

A document is never cut up itself. It becomes a list of pieces ``(buffer, start, length)`` over
two buffers that don't change: its text, and the three sentinels in a row. Cutting splits the
piece of the whole text in three, an arrangement puts the pieces in another order with sentinels
between them, and the same order read backwards restores the document from the arranged text.
Digests read the pieces one after the other, so that they need no copy of the whole output.

Where a document is cut, and whether it is, follows from a hash of its key alone: any run on any
cluster gives the same training text.

Defined results: a null text counts as empty; empty texts, and texts that hold a sentinel, stay as
they are (``plain``); a null key is hashed as empty text, so such documents are all cut by the same rule;
repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
SENTINEL_BUFFER = "".join(SENTINELS)
#: Documents of 100 that are rearranged, and of these how many start with their suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: The order in which each form shows the prefix (0), suffix (1) and middle (2) of a text.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
#: Code points that a digest encodes at once.
STRETCH = 1 << 16

PIECES = "array<struct<from_text: boolean, start: int, length: int>>"


def _piece(from_text: bool, start: Column | int, length: Column | int) -> Column:
    return F.struct(F.lit(from_text).alias("from_text"), F.lit(start).cast("int").alias("start"), F.lit(length).cast("int").alias("length"))


def _draw(key: Column, number: int) -> Column:
    """The ``number``-th group of eight hex digits of the key's hash, as a number."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _arranged(form: str, prefix: Column, middle: Column, length: Column) -> Column:
    sizes = ((F.lit(0), prefix), (prefix + middle, length - prefix - middle), (prefix, middle))
    return F.array(*[piece for part in ORDERS[form] for piece in (_piece(False, 3 * part, 3), _piece(True, *sizes[part]))])


def cut_and_arrange(key: Column, text: Column) -> Column:
    """``(form, prefix_chars, middle_chars, pieces)`` of a document; the two lengths are null for ``plain``."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text).cast("long")
    cuts = [_draw(key, number) % (length + 1) for number in (0, 1)]
    plain = (length == 0) | (_draw(key, 2) % 100 >= REARRANGED)
    for sentinel in SENTINELS:
        plain |= F.contains(text, F.lit(sentinel))
    form = F.when(plain, "plain").when(_draw(key, 3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    prefix, middle = F.least(*cuts), F.abs(cuts[0] - cuts[1])
    pieces = F.when(form == "plain", F.array(_piece(True, 0, length)))
    for name in ORDERS:
        pieces = pieces.when(form == name, _arranged(name, prefix, middle, length))
    return F.struct(form.alias("form"), F.when(~plain, prefix).alias("prefix_chars"), F.when(~plain, middle).alias("middle_chars"),
                    pieces.cast(PIECES).alias("pieces"))


def render(text: Column, pieces: Column) -> Column:
    """The text that the pieces spell."""
    buffer = lambda piece: F.when(piece["from_text"], F.coalesce(text, F.lit(""))).otherwise(SENTINEL_BUFFER)
    return F.array_join(F.transform(pieces, lambda piece: F.substr(buffer(piece), piece["start"] + 1, piece["length"])), "")


def restoring_pieces(output: Column, form: Column) -> Column:
    """Pieces over an arranged text that spell the document it was made from.

    A rearranged document holds no sentinel, so each sentinel's first place is its only one.
    """
    places = {part: F.locate(sentinel, output).cast("int") + 2 for part, sentinel in enumerate(SENTINELS)}
    pieces = F.when(form == "plain", F.array(_piece(True, 0, F.length(output))))
    for name, order in ORDERS.items():
        ends = [*[places[part] - 3 for part in order[1:]], F.length(output)]
        shown = {part: _piece(True, places[part], end - places[part]) for part, end in zip(order, ends)}
        pieces = pieces.when(form == name, F.array(*[shown[part] for part in (0, 2, 1)]))
    return pieces.cast(PIECES)


def _digest(text: str, pieces: list) -> str:
    found = sha256()
    for piece in pieces:
        buffer, end = (text if piece["from_text"] else SENTINEL_BUFFER), piece["start"] + piece["length"]
        for start in range(piece["start"], end, STRETCH):
            found.update(buffer[start:min(start + STRETCH, end)].encode())
    return found.hexdigest()


@F.pandas_udf(StringType())
def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """SHA-256, in hex, of what ``pieces`` over ``text`` spell in UTF-8; null text counts as empty."""
    for texts, pieces in batches:
        yield pd.Series([_digest(text or "", found) for text, found in zip(texts, pieces)], dtype=object)
