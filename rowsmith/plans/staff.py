"""Staff extract: normalization into employees, jobs and links, plus checks.

The flat extract has one row per employee and job.  Normalization takes
distinct projections; key uniqueness is deliberately not enforced (an
employee listed with two cities gives two employee rows), and the
``employee_city_conflicts`` check reports exactly those cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.graph import bipartite_components
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import overwrite_table

COLUMNS = ("employee_id", "name", "city_code", "home_city", "job_code", "job")
EMPLOYEE_COLUMNS = ("employee_id", "name", "city_code", "home_city")
JOB_COLUMNS = ("job_code", "job")
LINK_COLUMNS = ("employee_id", "job_code")


def read_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_jobs").select(*COLUMNS)


def employees(staff: DataFrame) -> DataFrame:
    return staff.select(*EMPLOYEE_COLUMNS).distinct()


def jobs(staff: DataFrame) -> DataFrame:
    return staff.select(*JOB_COLUMNS).distinct()


def employee_job_links(staff: DataFrame) -> DataFrame:
    return staff.select(*LINK_COLUMNS).distinct()


def multi_job_employees(staff: DataFrame) -> DataFrame:
    pairs = staff.where(F.col("job_code").isNotNull()).select("employee_id", "job_code").distinct()
    per = pairs.groupBy("employee_id").agg(F.count(F.lit(1)).alias("jobs"),
                                           F.array_sort(F.collect_list("job_code")).alias("job_codes"))
    return per.where(F.col("jobs") >= 2)


def city_conflicts(staff: DataFrame) -> DataFrame:
    cities = staff.where(F.col("city_code").isNotNull()).select("employee_id", "city_code").distinct()
    names = staff.where(F.col("name").isNotNull()).select("employee_id", "name").distinct()
    c = cities.groupBy("employee_id").agg(F.count(F.lit(1)).alias("cities"),
                                          F.array_sort(F.collect_list("city_code")).alias("city_codes"))
    n = names.groupBy("employee_id").agg(F.count(F.lit(1)).alias("names"))
    both = c.join(n, "employee_id", "full")
    both = both.select("employee_id", F.coalesce("cities", F.lit(0)).alias("cities"),
                       F.coalesce("names", F.lit(0)).alias("names"),
                       F.coalesce("city_codes", F.array().cast("array<string>")).alias("city_codes"))
    return both.where((F.col("cities") >= 2) | (F.col("names") >= 2))


def job_components(staff: DataFrame) -> DataFrame:
    nodes = staff.select("employee_id").where(F.col("employee_id").isNotNull())
    return bipartite_components(staff.select("employee_id", "job_code"), "employee_id", "job_code",
                                nodes=nodes)


def normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write employees, jobs and links (each overwritten); return employees.

    Each output is its own distinct projection, so each write reads only the
    columns it needs from the extract.
    """
    staff = read_staff(spark, tables_dir)
    overwrite_table(jobs(staff), target_dir(spark, tables_dir, "staff", "jobs"), read_back=False)
    overwrite_table(employee_job_links(staff), target_dir(spark, tables_dir, "staff", "employee_jobs"),
                    read_back=False)
    return overwrite_table(employees(staff), target_dir(spark, tables_dir, "staff", "employees"))


def job_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs(read_staff(spark, tables_dir))


def links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_job_links(read_staff(spark, tables_dir))


def components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_components(read_staff(spark, tables_dir))


def multi_job_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_job_employees(read_staff(spark, tables_dir))


def city_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_conflicts(read_staff(spark, tables_dir))


EMPLOYEES_SQL = "SELECT DISTINCT employee_id, name, city_code, home_city FROM staff_jobs"
JOB_CATALOG_SQL = "SELECT DISTINCT job_code, job FROM staff_jobs"
EMPLOYEE_JOB_LINKS_SQL = "SELECT DISTINCT employee_id, job_code FROM staff_jobs"
MULTI_JOB_EMPLOYEES_SQL = """
SELECT employee_id, count(*) AS jobs, list_sort(list(job_code)) AS job_codes
FROM (SELECT DISTINCT employee_id, job_code FROM staff_jobs WHERE job_code IS NOT NULL)
GROUP BY employee_id HAVING count(*) >= 2
"""
CITY_CONFLICTS_SQL = """
SELECT employee_id, count(DISTINCT city_code) AS cities, count(DISTINCT name) AS names,
       coalesce(list_sort(list(DISTINCT city_code) FILTER (WHERE city_code IS NOT NULL)), [])
         AS city_codes
FROM staff_jobs GROUP BY employee_id
HAVING count(DISTINCT city_code) >= 2 OR count(DISTINCT name) >= 2
"""
JOB_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT employee_id, job_code FROM staff_jobs
  WHERE employee_id IS NOT NULL AND job_code IS NOT NULL),
pairs AS (SELECT DISTINCT a.employee_id AS x, b.employee_id AS y FROM e a JOIN e b USING (job_code)),
reach(x, y) AS (
  SELECT x, y FROM pairs
  UNION
  SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
nodes AS (SELECT DISTINCT employee_id FROM staff_jobs WHERE employee_id IS NOT NULL),
comp AS (
  SELECT n.employee_id, coalesce(min(r.y), n.employee_id) AS component
  FROM nodes n LEFT JOIN reach r ON r.x = n.employee_id GROUP BY n.employee_id)
SELECT employee_id, least(employee_id, component) AS component,
       count(*) OVER (PARTITION BY least(employee_id, component)) AS component_size
FROM comp
"""
