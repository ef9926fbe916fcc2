"""Numeric Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = "273.15"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_numeric(c: Column | str) -> Column:
    """Parse to DOUBLE; invalid text and NaN become NULL."""
    d = _col(c).try_cast("double")
    return F.when(~F.isnan(d), d)


def nan_to_null(c: Column | str) -> Column:
    col = _col(c)
    return F.when(~F.isnan(col), col)


def kelvin_to_celsius(c: Column | str, scale: int = 2) -> Column:
    """Kelvin (an exact decimal) minus 273.15, rounded half up to ``scale`` places."""
    return F.round(_col(c) - F.lit(KELVIN_OFFSET).cast("decimal(5,2)"), scale)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round an exact decimal half up (Spark rounds decimals HALF_UP)."""
    return F.round(_col(c), scale)


def hours_between(start_seconds: Column | str, end_seconds: Column | str) -> Column:
    """Hours between two epoch-second values, as DOUBLE."""
    return (_col(end_seconds) - _col(start_seconds)) / F.lit(3600.0)


def classify_threshold(c: Column | str, threshold: float, above: str, below: str) -> Column:
    """``above`` when strictly greater than the threshold, ``below`` when at or
    under it, NULL when the value is NULL."""
    col = _col(c)
    return F.when(col > F.lit(threshold), F.lit(above)).when(col <= F.lit(threshold), F.lit(below))
