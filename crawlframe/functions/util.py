"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def like_escape(text: str) -> str:
    """Escape a literal so that LIKE matches it character for character."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def computed_once(value) -> Column:
    """The value, computed in a step of its own: filters on columns derived from
    it move down to that step but not into it, so nothing computes it twice."""
    return F.explode(F.array(value))
