"""Class journals: sheet rows split into a subject master and a filled detail table.

A subject block sets ``subject_code``, ``subject`` and ``teacher`` on its
first row only; later rows of the block leave them blank.  The detail table
fills the code down within each source file in sheet-row order (never across
files; rows above a file's first code stay NULL).  The fill is a bucketed
ordered scan over ``row_index`` ranges, so one block spanning a whole huge
workbook is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.ordered import fill_down
from rowsmith.session import read_table, target_dir
from rowsmith.sources.tables import overwrite_table

SHEET_COLUMNS = ("source_file", "row_index", "subject_code", "subject", "teacher", "student",
                 "lesson_date", "grade")
MASTER_COLUMNS = ("source_file", "row_index", "subject_code", "subject", "teacher")
DETAIL_COLUMNS = ("source_file", "row_index", "subject_code", "student", "lesson_date", "grade")
ABSENT_MARK = "н"


def read_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subject_sheet").select(*SHEET_COLUMNS)


def subject_master(sheet: DataFrame) -> DataFrame:
    """Rows that carry a subject code (no de-duplication)."""
    return sheet.where(F.col("subject_code").isNotNull()).select(*MASTER_COLUMNS)


def filled_detail(sheet: DataFrame, bucket_rows: int = 4096) -> DataFrame:
    """Every sheet row with its code filled down inside its file."""
    detail = sheet.select(*DETAIL_COLUMNS)
    return fill_down(detail, ["subject_code"], "row_index", keys=["source_file"],
                     bucket_width=bucket_rows).select(*DETAIL_COLUMNS)


def block_stats(detail: DataFrame) -> DataFrame:
    grade = F.col("grade")
    lead_digit = F.when(grade.rlike("^[1-5]"), F.substring(grade, 1, 1).cast("int"))
    return (detail.where(F.col("subject_code").isNotNull())
            .groupBy("source_file", "subject_code").agg(
                F.count(F.lit(1)).alias("lessons"),
                F.countDistinct("student").alias("students"),
                F.count_if(grade == F.lit(ABSENT_MARK)).alias("absences"),
                F.avg(lead_digit).alias("mean_grade")))


def student_attendance(detail: DataFrame) -> DataFrame:
    """Per journal file and student: lessons in any subject block, absences
    ('н') and the share of lessons missed."""
    rows = detail.where(F.col("student").isNotNull() & F.col("subject_code").isNotNull())
    per = rows.groupBy("source_file", "student").agg(
        F.count(F.lit(1)).alias("lessons"), F.count_if(F.col("grade") == F.lit(ABSENT_MARK)).alias("absences"))
    return per.withColumn("absence_rate", F.col("absences") / F.col("lessons"))


def attendance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_attendance(filled_detail(read_sheet(spark, tables_dir)))


def split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master table and the detail table ordered by file and row
    (both overwritten); return the detail table."""
    sheet = read_sheet(spark, tables_dir)
    return split_sheet_rows(sheet, target_dir(spark, tables_dir, "journals"))


def split_sheet_rows(sheet: DataFrame, target_dir: str) -> DataFrame:
    """The split for sheet rows from any reader (parquet or workbooks)."""
    overwrite_table(subject_master(sheet), target_dir + "/subject_master", read_back=False)
    detail = filled_detail(sheet).orderBy("source_file", "row_index")
    return overwrite_table(detail, target_dir + "/subject_detail")


def master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_master(read_sheet(spark, tables_dir))


def block_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_stats(filled_detail(read_sheet(spark, tables_dir)))


FILLED_DETAIL_SQL = """
SELECT source_file, row_index,
       last_value(subject_code IGNORE NULLS) OVER (
         PARTITION BY source_file ORDER BY row_index
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS subject_code,
       student, lesson_date, grade
FROM subject_sheet
"""

SUBJECT_MASTER_SQL = """
SELECT source_file, row_index, subject_code, subject, teacher FROM subject_sheet
WHERE subject_code IS NOT NULL
"""

BLOCK_STATS_SQL = f"""
SELECT source_file, subject_code, count(*) AS lessons, count(DISTINCT student) AS students,
       count(*) FILTER (WHERE grade = 'н') AS absences,
       avg(CASE WHEN regexp_matches(grade, '^[1-5]') THEN CAST(substr(grade, 1, 1) AS INTEGER) END)
         AS mean_grade
FROM ({FILLED_DETAIL_SQL}) WHERE subject_code IS NOT NULL
GROUP BY source_file, subject_code
"""

STUDENT_ATTENDANCE_SQL = f"""
SELECT source_file, student, count(*) AS lessons, count(*) FILTER (WHERE grade = 'н') AS absences,
       count(*) FILTER (WHERE grade = 'н') / count(*) AS absence_rate
FROM ({FILLED_DETAIL_SQL}) WHERE student IS NOT NULL AND subject_code IS NOT NULL
GROUP BY source_file, student
"""
