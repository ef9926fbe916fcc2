"""Banding: label numbers by ordered ranges, first match wins.

Ranges may overlap at their edges; because the first matching range wins,
an edge value lands in the earlier band (e.g. 2000 in 1990..2000, not in
2000..2010).  This is why half-open bucketizers are not used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """One labelled range; ``None`` bounds are open.  Bounds are inclusive
    unless ``strict_upper`` / ``strict_lower`` is set."""

    label: str
    lower: object = None
    upper: object = None
    strict_lower: bool = False
    strict_upper: bool = False

    def condition(self, col: Column) -> Column:
        cond = col.isNotNull()
        if self.lower is not None:
            cond = cond & ((col > F.lit(self.lower)) if self.strict_lower else (col >= F.lit(self.lower)))
        if self.upper is not None:
            cond = cond & ((col < F.lit(self.upper)) if self.strict_upper else (col <= F.lit(self.upper)))
        return cond


def assign_bands(c: Column | str, bands: Sequence[Band], otherwise: str | None = None) -> Column:
    """Label of the first band containing the value, else ``otherwise``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for band in bands:
        cond = band.condition(col)
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
    return expr.otherwise(F.lit(otherwise).cast("string"))
