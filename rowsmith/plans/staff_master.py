"""Master records of the staff: one employee row per id and one job row per code.

The extract contradicts itself: an employee may stand there with two names or
cities, a job with two spellings.  The value on most rows wins, and among
equals the text that comes first in code-point order.  Counts are aggregated
before anything is joined, so an employee on very many rows costs little more
than one on few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.staff import employee_job_links, read_staff
from rowsmith.session import target_dir
from rowsmith.sources.tables import overwrite_table


def _leading(value: str, rows: str) -> Column:
    """Of values with their numbers of rows, the one on most; NULL values and those on no row don't count."""
    return F.min_by(value, F.when(F.col(value).isNotNull() & (F.col(rows) > 0), F.struct(-F.col(rows), F.col(value))))


def _kept(counted: DataFrame, key: str, value: str) -> DataFrame:
    """The kept value of each key, from rows that stand for ``n`` rows each."""
    return (counted.groupBy(key, value).agg(F.sum("n").alias("n"))
            .groupBy(F.col(key).alias("kept_key")).agg(_leading(value, "n").alias(f"kept_{value}")))


def master_employees(staff: DataFrame) -> DataFrame:
    """One row per employee, and on how many of their rows another name or city stands (``conflicts``).

    The home city is chosen among the rows that carry the kept city code.
    """
    counted = (staff.distinct().groupBy("employee_id", "name", "city_code", "home_city")
               .agg(F.count(F.lit(1)).alias("n")))
    rows = counted
    for value in ("name", "city_code"):
        rows = rows.join(_kept(counted, "employee_id", value), F.col("employee_id").eqNullSafe(F.col("kept_key"))).drop("kept_key")
    differs = F.lit(False)
    for value in ("name", "city_code"):
        differs |= F.coalesce(F.col(value) != F.col(f"kept_{value}"), F.lit(False))
    in_city = F.col("city_code").eqNullSafe(F.col("kept_city_code"))
    return (rows.groupBy("employee_id", "kept_name", "kept_city_code", "home_city")
            .agg(F.sum(F.when(in_city, F.col("n")).otherwise(0)).alias("in_city"),
                 F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("conflicts"))
            .groupBy("employee_id", F.col("kept_name").alias("name"), F.col("kept_city_code").alias("city_code"))
            .agg(_leading("home_city", "in_city").alias("home_city"), F.sum("conflicts").alias("conflicts")))


def master_jobs(staff: DataFrame) -> DataFrame:
    counted = (staff.where(F.col("job_code").isNotNull()).distinct()
               .groupBy("job_code", "job").agg(F.count(F.lit(1)).alias("n")))
    return _kept(counted, "job_code", "job").select(F.col("kept_key").alias("job_code"), F.col("kept_job").alias("job"))


def master_links(staff: DataFrame) -> DataFrame:
    """Who holds which job; every link finds one employee and one job."""
    return employee_job_links(staff.where(F.col("job_code").isNotNull()))


def master_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three tables and return the employees."""
    staff = read_staff(spark, tables_dir)
    overwrite_table(master_jobs(staff), target_dir(spark, tables_dir, "staff_master", "jobs"), read_back=False)
    overwrite_table(master_links(staff), target_dir(spark, tables_dir, "staff_master", "employee_jobs"), read_back=False)
    return overwrite_table(master_employees(staff), target_dir(spark, tables_dir, "staff_master", "employees"))


MASTER_EMPLOYEES_SQL = """
WITH d AS (SELECT DISTINCT * FROM staff_jobs),
n AS (SELECT employee_id, name FROM d WHERE name IS NOT NULL GROUP BY employee_id, name
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY count(*) DESC, name) = 1),
c AS (SELECT employee_id, city_code FROM d WHERE city_code IS NOT NULL GROUP BY employee_id, city_code
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY count(*) DESC, city_code) = 1),
k AS (SELECT d.*, n.name AS kept_name, c.city_code AS kept_city
      FROM d LEFT JOIN n USING (employee_id) LEFT JOIN c USING (employee_id)),
h AS (SELECT employee_id, home_city FROM k
      WHERE home_city IS NOT NULL AND city_code IS NOT DISTINCT FROM kept_city
      GROUP BY employee_id, home_city
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY count(*) DESC, home_city) = 1)
SELECT k.employee_id, any_value(kept_name) AS name, any_value(kept_city) AS city_code,
       any_value(h.home_city) AS home_city,
       count(*) FILTER (WHERE k.name <> kept_name OR k.city_code <> kept_city) AS conflicts
FROM k LEFT JOIN h USING (employee_id) GROUP BY k.employee_id
"""
