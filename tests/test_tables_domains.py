"""Staff, journals, payments, movies and articles against the reference SQL."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from rowsmith.plans import journals as J
from rowsmith.plans import movies as M
from rowsmith.plans import payments as PAY
from rowsmith.plans import staff as S


def test_staff_projections(spark, sf_dir, check):
    staff = S.read_staff(spark, sf_dir)
    check(S.employees(staff), S.EMPLOYEES_SQL)
    check(S.jobs(staff), S.JOB_CATALOG_SQL)
    check(S.employee_job_links(staff), S.EMPLOYEE_JOB_LINKS_SQL)


def test_multi_job_and_conflicts(spark, sf_dir, check):
    staff = S.read_staff(spark, sf_dir)
    check(S.multi_job_employees(staff), S.MULTI_JOB_EMPLOYEES_SQL)
    check(S.city_conflicts(staff), S.CITY_CONFLICTS_SQL)


def test_job_components(spark, sf_dir, check):
    check(S.job_components(S.read_staff(spark, sf_dir)), S.JOB_COMPONENTS_SQL)


def test_components_by_hand(spark):
    # staff rows made up for the test
    rows = [("e3", "j1"), ("e2", "j1"), ("e2", "j2"), ("e9", "j2"), ("e5", None), ("e7", "j7")]
    staff = spark.createDataFrame([(e, None, None, None, j, None) for e, j in rows],
                                  ", ".join(f"{c} string" for c in S.COLUMNS))
    got = {r.employee_id: (r.component, r.component_size) for r in S.job_components(staff).collect()}
    assert got == {"e2": ("e2", 3), "e3": ("e2", 3), "e9": ("e2", 3), "e5": ("e5", 1), "e7": ("e7", 1)}


def test_journal_split(spark, sf_dir, check):
    sheet = J.read_sheet(spark, sf_dir)
    check(J.filled_detail(sheet), J.FILLED_DETAIL_SQL)
    check(J.subject_master(sheet), J.SUBJECT_MASTER_SQL)
    check(J.block_stats(J.filled_detail(sheet)), J.BLOCK_STATS_SQL)


def test_fill_down_is_idempotent_and_bucket_free(spark, sf_dir):
    sheet = J.read_sheet(spark, sf_dir)
    once = J.filled_detail(sheet, bucket_rows=7)
    twice = J.filled_detail(once.join(sheet.select("source_file", "row_index", "subject", "teacher"),
                                      ["source_file", "row_index"]), bucket_rows=100000)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_payments(spark, sf_dir, check):
    sched = PAY.read_schedules(spark, sf_dir)
    check(PAY.cumulative_payments(sched), PAY.CUMULATIVE_PAYMENTS_SQL)
    check(PAY.cumulative_payments(sched, keep_gaps=True), PAY.KEEP_GAPS_SQL)
    check(PAY.first_rows_cumulative(sched), PAY.FIRST_1000_SQL)
    check(PAY.loan_totals(sched), PAY.LOAN_TOTALS_SQL)
    check(PAY.schedule_check_summary(PAY.schedule_reasons(sched), PAY.gapped_loans(sched)),
          PAY.SCHEDULE_CHECKS_SQL)


def test_running_totals_null_rules(spark):
    rows = [(1, 1, None), (1, 2, 5.0), (1, 3, None), (1, 4, 2.0), (2, 1, 1.0)]
    df = spark.createDataFrame([(l, n, None, None, None, i, None) for l, n, i in rows],
                               "loan_id bigint, payment_no int, month date, payment float, "
                               "principal float, interest float, balance float")
    got = {(r.loan_id, r.payment_no): r.cum_interest for r in PAY.cumulative_payments(df).collect()}
    assert got == {(1, 1): None, (1, 2): 5.0, (1, 3): 5.0, (1, 4): 7.0, (2, 1): 1.0}
    gaps = {(r.loan_id, r.payment_no): r.cum_interest
            for r in PAY.cumulative_payments(df, keep_gaps=True).collect()}
    assert gaps[(1, 3)] is None and gaps[(1, 4)] == 7.0


def test_movies(spark, sf_dir, check, scratch_dir):
    catalog = M.read_movies(spark, sf_dir)
    labelled = M.label_movies(catalog)
    check(labelled, M.LABELLED_MOVIES_SQL)
    check(M.band_counts(labelled), M.BAND_COUNTS_SQL)
    check(M.rating_gate(catalog), M.RATING_GATE_SQL)
    M.route(labelled, scratch_dir)
    band = M.movies_in_band(spark, scratch_dir, "year", "1990_2000")
    check(band, M.MOVIES_IN_YEAR_1990_2000_SQL)
    plan = band._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "1990_2000" in plan
    # bands plus unrouted rows equal the catalog, for every scheme
    n = catalog.count()
    stores = spark.read.parquet(os.path.join(scratch_dir, "bands"))
    for scheme, _ in M.SCHEMES:
        stored = stores.where(F.col("scheme") == scheme).count()
        unrouted = labelled.where(F.col("rating_band").isNull()).count() if scheme == "rating" else 0
        assert stored + unrouted == n


def test_yearly_interest_share_matches_sql(spark, sf_dir, check):
    check(PAY.yearly_interest_share(PAY.read_schedules(spark, sf_dir)), PAY.YEARLY_INTEREST_SHARE_SQL)


def test_student_attendance_matches_sql(spark, sf_dir, check):
    check(J.student_attendance(J.filled_detail(J.read_sheet(spark, sf_dir))), J.STUDENT_ATTENDANCE_SQL)
