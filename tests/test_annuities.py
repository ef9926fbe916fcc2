"""Restored loan schedules against a step-by-step continuation of each annuity."""

from __future__ import annotations

import math

import pytest

from rowsmith.plans.annuities import restore_missing_payments
from rowsmith.plans.payments import AMOUNTS, read_schedules

SCHEMA = "loan_id long, payment_no int, month date, payment double, principal double, interest double, balance double"


def annuity(debt, rate, payment, periods):
    rows = []
    for no in range(1, periods + 1):
        interest = debt * rate
        debt -= payment - interest
        rows.append((no, payment, payment - interest, interest, debt))
    return rows


def continued(rows):
    """Fills one loan's rows {payment_no: amounts} payment by payment."""
    complete = sorted(no for no, r in rows.items() if all(a is not None and math.isfinite(a) for a in r))
    out = {}
    for no, row in rows.items():
        if no in complete or not complete:
            out[no] = row
            continue
        before = [c for c in complete if c < no]
        source = before[-1] if before else complete[0]
        payment, principal, interest, balance = rows[source]
        opening = balance + principal
        rate = interest / opening if opening else 0.0
        at = source
        while at < no:
            opening, at = balance, at + 1
            interest = opening * rate
            balance = opening - (payment - interest)
        while at > no:
            balance, at = opening, at - 1
            opening = (balance + payment) / (1 + rate)
            interest = opening * rate
        made = (payment, payment - interest, interest, balance)
        out[no] = tuple(m if a is None else a for a, m in zip(row, made))
    return out


def assert_restored(result, loans):
    got = {(r.loan_id, r.payment_no): r for r in result.collect()}
    assert len(got) == sum(len(rows) for rows in loans.values())
    for loan, rows in loans.items():
        for no, expected in continued(rows).items():
            row = got[loan, no]
            filled = any(a is None and e is not None for a, e in zip(rows[no], expected))
            assert row.restored == filled, (loan, no)
            for name, value in zip(AMOUNTS, expected):
                if value is None or math.isnan(value):
                    assert row[name] is None or math.isnan(row[name]), (loan, no, name)
                else:
                    assert row[name] == pytest.approx(value, rel=1e-9, abs=1e-6), (loan, no, name)


def test_gaps_edges_and_absent_payments(spark):
    # schedules made up for the test
    none = (None,) * 4
    base = {no: tuple(amounts) for no, *amounts in annuity(100_000.0, 0.01, 2_000.0, 60)}
    loans = {
        1: base | {1: none, 2: none, 30: none, 31: none, 60: none},
        2: {no: row for no, row in base.items() if no not in (4, 5, 6)} | {7: none},
        3: {no: none for no in range(1, 4)},
        4: base | {5: (2_000.0, None, None, 1.0), 6: (float("nan"), None, None, None)},
        5: {1: none, 2: (100.0, 100.0, 0.0, 500.0), 3: none, 4: none},
        6: {1: none, 3: (50.0, 50.0, 0.0, -50.0), 5: none},
        7: {2: none, 1500: tuple(annuity(9_000.0, 1e-7, 1.0, 1)[0][1:]), 4000: none},
        None: base | {9: none},
    }
    rows = [(loan, no, None, *amounts) for loan, of_loan in loans.items() for no, amounts in of_loan.items()]
    assert_restored(restore_missing_payments(spark.createDataFrame(rows + rows[:5], SCHEMA)), loans)


def test_whole_table(spark, sf_dir):
    schedules = read_schedules(spark, sf_dir)
    loans = {}
    for r in schedules.distinct().collect():
        loans.setdefault(r.loan_id, {})[r.payment_no] = tuple(r[a] for a in AMOUNTS)
    result = restore_missing_payments(schedules)
    assert_restored(result, loans)
    assert result.where("payment is null").count() == 0


def test_empty_table(spark):
    assert restore_missing_payments(spark.createDataFrame([], SCHEMA)).count() == 0
