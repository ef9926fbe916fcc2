"""Entity-attribute-value change logs: pivot one row per (entity, instant)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field_matches(field: Column, names: Sequence[str]) -> Column:
    """Field name equal to one of ``names`` ignoring case only (spaces count)."""
    return F.lower(field).isin([n.lower() for n in names])


def pivot_change_log(
    log: DataFrame,
    entity: str,
    time: str,
    field: str,
    value: str,
    values: Mapping[str, str],
    flags: Mapping[str, str] | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """One row per ``(entity, time)`` having a row of a tracked field.

    ``values`` maps an output column to a field name: the greatest non-NULL
    value of that field at the instant (code-point order), else NULL.
    ``flags`` maps an output column to a field name: 1 when the instant has a
    row of that field (whatever its value), else NULL.  Field names match
    ignoring case.  This is a single aggregation, not one self-join per field.
    """
    flags = dict(flags or {})
    tracked = list(values.values()) + list(flags.values())
    name = F.lower(F.col(field))
    rows = log.where(field_matches(F.col(field), tracked))
    aggs = [F.max(F.when(name == F.lit(f.lower()), F.col(value))).alias(out) for out, f in values.items()]
    aggs += [F.max(F.when(name == F.lit(f.lower()), F.lit(1))).alias(out) for out, f in flags.items()]
    return rows.groupBy(entity, *extra_keys, time).agg(*aggs)
