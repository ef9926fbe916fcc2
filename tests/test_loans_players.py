"""Loan cleaning, player bands and null profiles against the reference SQL."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowsmith.operators.profile import null_profile
from rowsmith.plans import loans as L
from rowsmith.plans import players as P
from rowsmith.plans import profiles


@pytest.fixture(scope="module")
def raw(spark, sf_dir):
    return L.read_applications(spark, sf_dir)


def test_clean_applications_match_sql(raw, check):
    check(L.clean_applications(raw), L.CLEAN_APPLICATIONS_SQL)


def test_null_profile_matches_sql(raw, check):
    check(null_profile(L.clean_applications(raw)), L.LOAN_NULL_PROFILE_SQL)


def test_purpose_counts_match_sql(raw, check):
    check(L.purpose_category_counts(L.clean_applications(raw)), L.PURPOSE_CATEGORY_COUNTS_SQL)


def test_quarantine_matches_sql(raw, check):
    check(L.quarantine_counts(L.numeric_text_reasons(raw)), L.APPLICATIONS_QUARANTINE_SQL)


def test_cleaning_edge_cases(spark):
    # application rows made up for the test, with bad numbers and overlapping purposes
    rows = [("1.0", " -5.5 ", "30", "Высшее", "женат", "F", "сотрудник", "0", "100", "покупка авто"),
            ("1", "-5.5", "30", "Высшее", "женат", "F", "сотрудник", "0", "100.0", "покупка авто"),
            ("два", "n/a", "40", "среднее", None, "M", "сотрудник", "1", None, "свадьба и жильё"),
            ("", "12 500", "40", "среднее", None, "M", None, "1", None, None),
            ("-1.9", "1,5e5", "50", "среднее", None, "M", None, "0", "300", "ремонт")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in L.RAW_COLUMNS))
    out = L.clean_applications(raw).collect()
    assert len(out) == 4  # the first two rows are equal after casting
    by_children = {r.CHILDREN: r for r in out}
    assert by_children[1].TOTAL_INCOME == 100.0 and by_children[1].PURPOSE_CATEGORY == "операции с автомобилем"
    assert by_children[-1].TOTAL_INCOME2 == 300.0 and by_children[-1].PURPOSE_CATEGORY is None
    none_rows = [r for r in out if r.CHILDREN is None]
    wedding = [r for r in none_rows if r.PURPOSE == "свадьба и жильё"][0]
    assert wedding.PURPOSE_CATEGORY == "операции с недвижимостью"  # first matching rule wins
    assert wedding.TOTAL_INCOME2 == 100.0  # mean of its income type
    assert [r for r in none_rows if r.PURPOSE is None][0].TOTAL_INCOME2 == 300.0  # NULL type is a group


def test_sample_sizes_and_repeatability(spark, sf_dir, raw):
    s1 = L.sample_by_income_type(raw, 0.01, seed=3)
    s2 = L.sample_by_income_type(raw, 0.01, seed=3)
    assert s1.exceptAll(s2).count() == 0
    sizes = raw.groupBy("income_type").count().collect()
    got = {r.income_type: r["count"] for r in s1.groupBy("income_type").count().collect()}
    for r in sizes:
        n = r["count"]
        k = got.get(r.income_type, 0)
        assert abs(k - 0.01 * n) <= 3 * (0.01 * n) ** 0.5 + 1 and k >= 1
    assert s1.exceptAll(raw).count() == 0  # rows are copies of input rows


@pytest.fixture(scope="module")
def players_raw(spark, sf_dir):
    return P.read_players(spark, sf_dir)


def test_clean_players_match_sql(players_raw, check):
    check(P.clean_players(players_raw), P.CLEAN_PLAYERS_SQL)


def test_age_bands_match_sql(players_raw, check):
    check(P.age_band_report(P.clean_players(players_raw)), P.AGE_BAND_REPORT_SQL)


def test_club_counts_match_sql(players_raw, check):
    check(P.club_player_counts(P.clean_players(players_raw)), P.CLUB_PLAYER_COUNTS_SQL)


def test_age_band_edges(spark):
    # player rows made up for the test, one per band edge
    ages = ["19", "20", "30", "31", "36", "37", " 25", "x"]
    rows = [(str(i), "n", a, "c", "Club", "p", "1", "v", None, None) for i, a in enumerate(ages)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in P.SHEET_COLUMNS))
    got = {r.age: r.age_group for r in P.clean_players(raw).collect()}
    assert got == {"19": "до 20", "20": "от 20 до 30", "30": "от 20 до 30", "31": "от 30 до 36",
                   "36": "от 30 до 36", "37": "старше 36", " 25": "от 20 до 30", "x": "старше 36"}


def test_null_profile_all_matches_sql(spark, sf_dir, check):
    cols = {t: pq.read_schema(f"{sf_dir}/{t}.parquet").names for t in profiles.RAW_TABLES}
    check(profiles.null_profile_all(spark, sf_dir), profiles.null_profile_all_sql(cols))


def test_debt_rate_by_income_band_matches_sql(raw, check):
    check(L.debt_rate_by_income_band(L.clean_applications(raw)), L.DEBT_RATE_BY_INCOME_BAND_SQL)


def test_null_profile_all_columns_are_the_stored_ones(sf_dir):
    for t, cols in profiles.RAW_TABLE_COLUMNS.items():
        assert pq.read_schema(f"{sf_dir}/{t}.parquet").names == cols


def test_cleaning_from_csv_extracts_equals_cleaning_tables(spark, raw, players_raw, scratch_dir):
    import os

    from rowsmith.sources.csv import write_csv

    write_csv(raw, os.path.join(scratch_dir, "apps"), files=3)
    write_csv(players_raw, os.path.join(scratch_dir, "players"), files=2)
    a = L.clean_applications(L.read_applications_csv(spark, os.path.join(scratch_dir, "apps")))
    b = L.clean_applications(raw)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = P.clean_players(P.read_players_csv(spark, os.path.join(scratch_dir, "players")))
    d = P.clean_players(players_raw)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
