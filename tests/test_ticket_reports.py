"""Paths of tickets and keywords of groups, against SQL and hand-made logs."""

from __future__ import annotations

import math

import pytest

from rowsmith.plans import ticket_reports as R
from rowsmith.plans.tickets import read_log, timeline_frame

SCHEMA = "objectid long, restime long, fieldname string, fieldvalue string"


def test_paths_match_sql(spark, sf_dir, check):
    check(R.path_variants(timeline_frame(read_log(spark, sf_dir))), R.PATH_VARIANTS_SQL)


def test_keywords_match_sql(spark, sf_dir, check):
    check(R.group_keywords(read_log(spark, sf_dir)), R.GROUP_KEYWORDS_SQL)


def test_paths_name_each_stay_once(spark):
    # tickets made up for the test
    day = 86400
    log = spark.createDataFrame([
        (1, 0, "status", "new"), (1, day, "status", "new"), (1, 2 * day, "status", "open"), (1, 3 * day, "status", "new"),
        (2, 5, "status", "new"), (2, 6, "GNAME2", "A"), (2, 7, "STATUS", "open"), (2, 7 + day, "status", "new"),
        (3, 9, "GNAME2", "A"), (4, 1, "comment", "never tracked"),
    ], SCHEMA)
    got = {tuple(r.path): (r.tickets, r.share, r.mean_hours) for r in R.path_variants(timeline_frame(log)).collect()}
    assert got == {("new", "open", "new"): (2, pytest.approx(2 / 3), pytest.approx((72 + 24 + 2 / 3600) / 2)),
                   (): (1, pytest.approx(1 / 3), 0.0)}


def test_comments_belong_to_the_group_that_holds_the_ticket(spark):
    # comments made up for the test
    day = 86400
    log = spark.createDataFrame([
        (1, 0, "comment", "before any group"), (1, 10, "GNAME2", "A"), (1, 10, "Comment", "Printer: PRINTER, принтер2x"),
        (1, 5 * day, "comment", "printer again"), (1, 6 * day, "GNAME2", "B"), (1, 9 * day, "comment", "toner"),
        (2, 1, "GNAME2", "A"), (2, 2, "comment", "toner"), (2, 3, "GNAME2", ""), (2, 4, "comment", "nobody"),
        (2, 5, "comment", None), (3, 1, "comment", "no group at all"),
    ], SCHEMA)
    got = {(r.group_name, r.word): (r.tickets, r.all_tickets, r.score) for r in R.group_keywords(log).collect()}
    once, both = pytest.approx(math.log(2)), pytest.approx(0.0)
    assert got == {("A", "printer"): (1, 1, once), ("A", "принтер"): (1, 1, once), ("A", "x"): (1, 1, once),
                   ("A", "again"): (1, 1, once), ("A", "toner"): (1, 2, both), ("B", "toner"): (1, 2, both)}
    assert [r.word for r in R.group_keywords(log, top=2).where("group_name = 'A'").orderBy("word").collect()] == ["again", "printer"]
