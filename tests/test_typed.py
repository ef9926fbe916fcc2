"""Types found from all values of text columns, and text read as typed values."""

from __future__ import annotations

import math

import pytest

from rowsmith.functions.typed import type_facts, with_found_types

# Columns made up for the test, each with the type that all of its values fit.
COLUMNS = {
    "whole": (["1", " -7 ", "+9223372036854775807", "", None], "BIGINT", 3, 3),
    "too long": (["1", "9223372036854775808", None, " ", "2"], "DOUBLE", 3, 3),
    "number": (["1.", ".5", "-2e-3", "NaN", "-Infinity"], "DOUBLE", 5, 5),
    "day": (["2024-02-29", "0001-01-01", None, "", "  "], "DATE", 2, 0),
    "no day": (["2023-02-29", "2024-02-29", None, None, None], "STRING", 2, 0),
    "moment": (["02-29-2024 23:59:59", None, "", "", ""], "TIMESTAMP", 1, 0),
    "no moment": (["02-29-2024 24:59:59", None, "", "", ""], "STRING", 1, 0),
    "mixed": (["1", "2", "3", "4", "x"], "STRING", 5, 4),
    "never": ([None, "", " ", None, "   "], "STRING", 0, 0),
    "signs": (["+", "-", ".", "e5", "1e"], "STRING", 5, 0),
}


@pytest.fixture(scope="module")
def table(spark):
    schema = ", ".join(f"`{name}` string" for name in COLUMNS)
    return spark.createDataFrame(list(zip(*(values for values, *_ in COLUMNS.values()))), schema)


@pytest.mark.parametrize("parts", [1, 5])
def test_all_values_decide(table, parts):
    found = {r.col_name: tuple(r)[1:] for r in type_facts(table.repartition(parts)).collect()}
    assert found == {name: facts for name, (_, *facts) in COLUMNS.items() for facts in [tuple(facts)]}


def test_table_takes_the_found_types(table):
    rows = with_found_types(table)
    assert [t for _, t in rows.dtypes] == ["bigint", "double", "double", "date", "string", "timestamp", *["string"] * 4]
    first = rows.where("whole = 1").first()
    assert first["number"] == 1.0 and first["day"].isoformat() == "2024-02-29" and first["moment"].second == 59
    assert sorted(r.whole for r in rows.where("whole IS NOT NULL").collect()) == [-7, 1, 2 ** 63 - 1]
    assert sum(math.isnan(r.number) for r in rows.collect()) == 1


def test_found_types_of_no_rows(table):
    assert {r.found_type for r in type_facts(table.limit(0)).collect()} == {"STRING"}
