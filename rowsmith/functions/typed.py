"""Text to typed values, and the type that all values of a text column share.

Extracts hand everything over as text.  ``typed`` turns one column into a declared
type; ``type_facts`` finds the type from all values in one aggregation, so neither
the order of the rows nor their split over files matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DateType, DoubleType, IntegerType, LongType, ShortType, StringType, StructField, StructType,
    TimestampNTZType, TimestampType,
)

ISO_TIMES = "yyyy-MM-dd[ HH:mm:ss]"
SHEET_TIMES = "MM-dd-yyyy HH:mm:ss"
NUMBER = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)$"
FOUND_TYPES = {"BIGINT": LongType(), "DOUBLE": DoubleType(), "DATE": DateType(), "TIMESTAMP": TimestampType(),
               "STRING": StringType()}


def typed(value: Column, kind: DataType, times: Sequence[str] = (ISO_TIMES, SHEET_TIMES)) -> Column:
    """The value that a text stands for, NULL if it isn't one of the type.

    Spaces at the ends don't count, except in text.  Dates and timestamps are read in
    any of the layouts ``times``; a whole number may also be written ``7.0`` or ``7E0``.
    """
    if isinstance(kind, StringType):
        return value
    text = F.btrim(value)
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.coalesce(*(F.try_to_timestamp(text, F.lit(layout)) for layout in times)).cast(kind)
    if isinstance(kind, (ByteType, ShortType, IntegerType, LongType)):
        number = text.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number.try_cast(kind))
    return text.try_cast(kind)


def _fits(text: Column) -> dict[str, Column]:
    """For each type but STRING, the narrowest first, whether a trimmed text is one of its values."""
    return {
        "BIGINT": text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("bigint").isNotNull(),
        "DOUBLE": text.rlike(NUMBER),
        "DATE": text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull(),
        "TIMESTAMP": text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        & F.try_to_timestamp(text, F.lit(SHEET_TIMES)).isNotNull(),
    }


def type_facts(table: DataFrame) -> DataFrame:
    """Rows ``(col_name, found_type, filled, numbers)``, one for each text column.

    NULL, empty text and spaces are missing.  ``filled`` counts the other values and
    ``numbers`` those that are numbers.  The type is the first of BIGINT, DOUBLE, DATE
    and TIMESTAMP that all of them fit, else STRING.
    """
    facts = []
    for place, name in enumerate(table.columns):
        text = F.btrim(F.col(f"`{name}`"))
        facts.append(F.count_if(text != "").alias(f"{place} filled"))
        facts += [F.count_if(fits).alias(f"{place} {kind}") for kind, fits in _fits(text).items()]
    counts = table.agg(*facts)
    rows = []
    for place, name in enumerate(table.columns):
        count = lambda fact: F.col(f"`{place} {fact}`")
        found = F.lit("STRING")
        for kind in reversed([k for k in FOUND_TYPES if k != "STRING"]):
            found = F.when((count("filled") > 0) & (count(kind) == count("filled")), kind).otherwise(found)
        rows.append(F.struct(F.lit(name).alias("col_name"), found.alias("found_type"), count("filled").alias("filled"),
                             count("DOUBLE").alias("numbers")))
    return counts.select(F.inline(F.array(*rows)))


def with_found_types(table: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """A table of text columns with each column in the type found for it.  Missing values become NULL, but in text."""
    found = {r.col_name: FOUND_TYPES[r.found_type] for r in (facts or type_facts(table)).collect()}
    schema = StructType([StructField(c, found[c]) for c in table.columns])
    return table.select(*(typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema))
