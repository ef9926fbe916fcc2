"""JSON payload functions built on Spark's VARIANT type (JVM side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(c: Column | str) -> Column:
    """Parse JSON text to VARIANT; malformed text gives NULL."""
    return F.try_parse_json(_col(c))


def is_json_object(variant: Column) -> Column:
    return F.schema_of_variant(variant).startswith("OBJECT")


def has_number_at(variant: Column, path: str) -> Column:
    """True when ``path`` holds a JSON number (quoted numbers do not count)."""
    kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    return F.coalesce(kind.rlike(_NUMERIC_VARIANT), F.lit(False))


def number_at(variant: Column, path: str, dtype: str = "decimal(38,12)") -> Column:
    """The JSON number at ``path`` as an exact decimal, NULL if absent or not a number."""
    return F.when(has_number_at(variant, path), F.try_variant_get(variant, path, dtype))


def extract_json(c: Column | str, path: str, dtype: str = "decimal(38,12)") -> Column:
    """Numeric value at ``path`` of JSON text, NULL for bad or missing input."""
    return number_at(parse_payload(c), path, dtype)
