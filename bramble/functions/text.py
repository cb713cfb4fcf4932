"""String expressions for titles, link targets and raw lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: a $ would also match before a last line separator, which is no such character.
# Characters U+0000 to U+0020: what a title or link target loses at both ends.
_CONTROL_OR_SPACE = r"[\x{0000}-\x{0020}]"


def clean_title(col: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, newlines, controls).

    Spark's ``trim`` only removes spaces, so a regex over the control range is used.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\z", "")


def is_blank(col: Column | str) -> Column:
    """True for an empty string or one made only of characters up to U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(rf"^{_CONTROL_OR_SPACE}*\z")
