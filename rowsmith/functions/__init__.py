"""Column functions: everything here returns a ``pyspark.sql.Column``."""

from rowsmith.functions.bands import Band, assign_bands
from rowsmith.functions.numbers import (
    classify_threshold, hours_between, kelvin_to_celsius, nan_to_null, round_half_up, to_numeric,
)
from rowsmith.functions.payloads import extract_json, has_number_at, is_json_object, number_at, parse_payload

__all__ = [
    "Band", "assign_bands",
     "classify_threshold", "hours_between",
    "kelvin_to_celsius", "nan_to_null", "round_half_up", "to_numeric", "extract_json",
    "has_number_at", "is_json_object", "number_at", "parse_payload",
    
    
]
