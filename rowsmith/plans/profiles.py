"""Null profile of every raw input table, one pass per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.profile import table_null_profile
from rowsmith.session import read_table

RAW_TABLES = ("ticket_log", "loan_applications", "players", "subject_sheet", "staff_jobs",
              "payment_schedules", "movies", "article_feed", "bookings", "guests", "hotels",
              "weather_payloads")


# Columns of the raw input tables, in stored order.
RAW_TABLE_COLUMNS = {
    "ticket_log": ["objectid", "restime", "fieldname", "fieldvalue"],
    "loan_applications": ["children", "days_employed", "dob_years", "education", "family_status", "gender",
                          "income_type", "debt", "total_income", "purpose"],
    "players": ["player_id", "name", "age", "nationality", "club", "position", "overall", "value", "joined",
                "contract_valid_until"],
    "subject_sheet": ["source_file", "row_index", "subject_code", "subject", "teacher", "student",
                      "lesson_date", "grade"],
    "staff_jobs": ["employee_id", "name", "city_code", "home_city", "job_code", "job"],
    "payment_schedules": ["loan_id", "payment_no", "month", "payment", "principal", "interest", "balance"],
    "movies": ["movie_id", "movies_type", "director", "year_of_issue", "length_in_minutes", "rate"],
    "article_feed": ["id", "category_id", "rate", "title", "author"],
    "bookings": ["client_id", "booking_date", "room_type", "hotel_id", "booking_cost", "currency"],
    "guests": ["client_id", "age", "name", "type"],
    "hotels": ["hotel_id", "name", "address"],
    "weather_payloads": ["reading_id", "provider", "city", "observed_at", "received_at", "payload"],
}


def null_profile_all(spark: SparkSession, tables_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Rows (table_name, col_name, null_count, rows) over all columns of all tables."""
    parts = [table_null_profile(read_table(spark, tables_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def null_profile_all_sql(tables_and_columns: dict[str, list[str]]) -> str:
    """DuckDB SQL stating the profile, given each table's columns."""
    parts = []
    for t, cols in tables_and_columns.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS col_name, "
                         f"count(*) - count(\"{c}\") AS null_count, count(*) AS rows FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_ALL_SQL = null_profile_all_sql(RAW_TABLE_COLUMNS)
