"""Planar geometry on raw longitude/latitude degrees for hotspot clustering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """Planar distance between (x, y) and (cx, cy), in degrees; not geodesic."""
    dx = x - cx
    dy = y - cy
    return F.sqrt(dx * dx + dy * dy)


def squared_distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    dx = x - cx
    dy = y - cy
    return dx * dx + dy * dy


def coincides(x: Column, y: Column, cx: Column, cy: Column, decimals: int = 6) -> Column:
    """True when both coordinates agree after rounding each to ``decimals`` places."""
    return (F.round(x, decimals) == F.round(cx, decimals)) & (F.round(y, decimals) == F.round(cy, decimals))
