"""Near repeats: offences that follow another of the same category close by and soon after."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_FLOOR, Decimal
from itertools import groupby
from math import sqrt
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.functions.geometry import euclidean
from bramble.operators.incidents import latest_versions

MAX_DISTANCE = 0.005
MAX_DAYS = 28
DISTANCE_DECIMALS = 9
#: Cells along each side of a tile, and multiples of ``max_days`` in a period. Larger ones need fewer copies at their edges.
TILE_CELLS = 16
PERIOD_SPANS = 8
GROUP = ["Category", "tile_x", "tile_y", "period"]
PRIOR_SCHEMA = "PdId long, Category string, at long, X double, Y double, prior_PdId long, prior_at long, prior_X double, prior_Y double"


def near_repeats(incidents: DataFrame, max_distance: float = MAX_DISTANCE, max_days: int = MAX_DAYS) -> DataFrame:
    """``(PdId, Category, Dates, prior_PdId, prior_Dates, distance)`` per offence that repeats an earlier one.

    The newest version of every offence counts, if it has a point. The earlier offence has the same
    category and another ``IncidntNum``, lies up to ``max_days`` back and up to ``max_distance``
    away (planar, rounded to DISTANCE_DECIMALS). Of several the latest is named, ties to the greatest ``PdId``.

    Offences are never paired with each other. They are dealt out by category, tile and period, with copies
    of those near an edge, and each group is read once in order of time (see ``_Places``). So what is moved
    grows with the offences, however densely they lie.
    """
    span = max_days * 86_400_000_000
    side = max_distance * 1.01  # room for distances that are rounded down
    offences = latest_versions(incidents.select("PdId", "IncidntNum", "Dates", "Category", "X", "Y", "LoadedAt")) \
        .where((F.abs("X") < float("inf")) & (F.abs("Y") < float("inf"))) \
        .dropna(subset=["IncidntNum", "Dates", "Category"]) \
        .select("PdId", "IncidntNum", F.unix_micros("Dates").alias("at"), "Category", "X", "Y",
                _whole(F.col("X") / F.lit(side)).alias("cell_x"), _whole(F.col("Y") / F.lit(side)).alias("cell_y"))

    def tile(cell: Column) -> Column:
        return _whole(cell / F.lit(TILE_CELLS))

    def period(at: Column) -> Column:
        return F.floor(at / F.lit(span * PERIOD_SPANS))

    # An offence asks in its own group only; copies of it answer in every group that its neighbours may be in.
    asks = (F.col("tile_x") == tile(F.col("cell_x"))) & (F.col("tile_y") == tile(F.col("cell_y"))) & (F.col("period") == period(F.col("at")))
    dealt = offences.select("*", F.explode(_different(*[tile(F.col("cell_x") + i) for i in (-1.0, 0.0, 1.0)])).alias("tile_x")) \
        .select("*", F.explode(_different(*[tile(F.col("cell_y") + i) for i in (-1.0, 0.0, 1.0)])).alias("tile_y")) \
        .select("*", F.explode(_different(period(F.col("at")), period(F.col("at") + span))).alias("period")) \
        .withColumn("asks", asks)
    # A distance that is rounded to at most max_distance lies below this.
    unit = Decimal(1).scaleb(-DISTANCE_DECIMALS)
    below = float(Decimal(str(max_distance)).quantize(unit, ROUND_FLOOR) + unit / 2)

    key_of = itemgetter(*[dealt.columns.index(name) for name in GROUP])
    names = [part.split()[0] for part in PRIOR_SCHEMA.split(", ")]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, places = None, None
        for batch in batches:
            found = []
            rows = zip(*[batch[name].tolist() for name in batch.columns], strict=True)
            for this, members in groupby(rows, key_of):
                if this != group:
                    group, places = this, _Places(below, span)
                for pd_id, incident, at, category, x, y, cell_x, cell_y, *_, asking in members:
                    prior = places.add(at, pd_id, incident, x, y, cell_x, cell_y, asking)
                    if prior:
                        found.append((pd_id, category, at, x, y, prior[1], prior[0], *prior[3:]))
            yield pd.DataFrame(found, columns=names)

    found = dealt.repartition(*GROUP).sortWithinPartitions(*GROUP, "at", "PdId").mapInPandas(find, PRIOR_SCHEMA)
    return found.select("PdId", "Category", F.timestamp_micros("at").alias("Dates"), "prior_PdId", F.timestamp_micros("prior_at").alias("prior_Dates"),
                        euclidean(F.col("prior_X"), F.col("prior_Y"), F.col("X"), F.col("Y")).alias("distance"))


def _whole(value: Column) -> Column:
    return F.rint(value) + F.lit(0.0)  # no negative zero, which would make a group of its own


def _different(*values: Column) -> Column:
    return F.array_distinct(F.array(*values))


class _Places:
    """The points of one group where offences happened lately, by cell, the latest last.

    Each point keeps its last offence, and the last one of another incident. An offence looks through
    its own cell and those around it, from the latest point back to the first one that is near enough.
    """

    def __init__(self, below: float, span: int):
        self.below, self.span = below, span
        self.cells: dict[tuple, dict[tuple, tuple]] = {}
        self.waiting: list[tuple] = []

    def add(self, at: int, pd_id: int, incident: int, x: float, y: float, cell_x: float, cell_y: float, asks: bool) -> tuple | None:
        """Take in the next offence and return the latest earlier one that it repeats, if it asks."""
        if self.waiting and self.waiting[0][1][0] != at:  # offences of one moment don't repeat each other
            for cell, offence in self.waiting:
                self._keep(cell, offence)
            self.waiting.clear()
        self.waiting.append(((cell_x, cell_y), (at, pd_id, incident, x, y)))
        return self._latest(at, incident, x, y, cell_x, cell_y) if asks else None

    def _keep(self, cell: tuple, offence: tuple) -> None:
        points = self.cells.setdefault(cell, {})
        last, other = points.pop(offence[3:], (None, None))
        points[offence[3:]] = offence, last if last and last[2] != offence[2] else other
        while (oldest := next(iter(points))) and points[oldest][0][0] < offence[0] - self.span:
            del points[oldest]

    def _latest(self, at: int, incident: int, x: float, y: float, cell_x: float, cell_y: float) -> tuple | None:
        best, since = None, (at - self.span,)
        for i in (0.0, -1.0, 1.0):
            for j in (0.0, -1.0, 1.0):
                for last, other in reversed(self.cells.get((cell_x + i, cell_y + j), {}).values()):
                    if last < since:
                        break
                    found = last if last[2] != incident else other
                    if found and found > since:
                        dx, dy = found[3] - x, found[4] - y
                        if sqrt(dx * dx + dy * dy) < self.below:
                            best = since = found
        return best
