"""Master records of the staff: contradictions settled, keys unique, no orphans."""

from __future__ import annotations

from rowsmith.plans import staff_master as S
from rowsmith.plans.staff import read_staff
from rowsmith.session import target_dir

SCHEMA = "employee_id string, name string, city_code string, home_city string, job_code string, job string"


def test_employees_match_sql(spark, sf_dir, check):
    check(S.master_employees(read_staff(spark, sf_dir)), S.MASTER_EMPLOYEES_SQL)


def test_most_rows_win_and_ties_go_to_the_first_text(spark):
    # staff made up for the test
    staff = spark.createDataFrame([
        ("1", "Ann", "A", "Aston", "j1", "Cook"), ("1", "Ann", "B", "Bury", "j2", "Clerk"),
        ("1", "Anna", "B", None, "j3", None), ("1", "Anna", "B", None, "j3", None),
        ("2", "Bo", "D", "Derby", "j1", "cook "), ("2", "Al", "C", "Crewe", "j2", "Clerk"),
        ("3", None, None, "Leeds", None, "Driver"), ("3", None, None, None, "j1", "Cook"),
        ("4", None, "E", None, "j3", None),
        (None, "No id", "F", "Frome", "j4", "Guard"),
    ], SCHEMA)
    got = {r.employee_id: tuple(r)[1:] for r in S.master_employees(staff).collect()}
    assert got == {"1": ("Ann", "B", "Bury", 2), "2": ("Al", "C", "Crewe", 1), "3": (None, None, "Leeds", 0),
                   "4": (None, "E", None, 0), None: ("No id", "F", "Frome", 0)}
    assert {tuple(r) for r in S.master_jobs(staff).collect()} == {
        ("j1", "Cook"), ("j2", "Clerk"), ("j3", None), ("j4", "Guard")}


def test_tables_have_unique_keys_and_links_find_them(spark, sf_dir):
    employees = S.master_records_job(spark, sf_dir)
    jobs, links = (spark.read.parquet(target_dir(spark, sf_dir, "staff_master", name)) for name in ("jobs", "employee_jobs"))
    assert employees.count() == employees.select("employee_id").distinct().count()
    assert jobs.count() == jobs.select("job_code").distinct().count()
    assert links.join(employees, "employee_id", "left_anti").count() == 0
    assert links.join(jobs, "job_code", "left_anti").count() == 0
