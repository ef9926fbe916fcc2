"""CSV readers and writers that keep text exactly.

Spark's CSV writer trims leading and trailing spaces by default and its
reader turns an unquoted empty field into NULL; the options below keep
spaces, write empty text quoted and NULL as an empty field, so a round trip
through a folder of CSV files returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# On read, the parser hands an unquoted empty field over as ``nullValue`` and a
# quoted empty field as ``emptyValue``.  A control character that does not
# occur in the extracts is used as the NULL marker so that the two stay apart:
# an empty field is NULL, ``""`` is empty text.
READ_NULL_MARK = "\u0001"

_TEXT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a header CSV folder; NULL as an empty field, empty text as ``""``."""
    out = df.repartition(files) if files else df
    (out.write.mode("overwrite").options(**_TEXT_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path))


def all_text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_csv_strings(spark: SparkSession, path: str, columns=None, sep: str = ",",
                     encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Read a header CSV file or folder with every column as text.

    With ``columns`` the schema is declared (no inference pass); otherwise
    the header names the columns and all are read as text.  Quoted fields may
    span lines, so each file is read in one task; clear ``multi_line`` to split
    large files that are known to hold one record per line.
    """
    reader = (spark.read.options(**_TEXT_OPTIONS).option("sep", sep).option("encoding", encoding)
              .option("multiLine", str(multi_line).lower()).option("nullValue", READ_NULL_MARK)
              .option("emptyValue", ""))
    if columns is not None:
        return reader.schema(all_text_schema(columns)).csv(path)
    return reader.option("inferSchema", "false").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a header CSV with declared types; an empty field is NULL, ``NaN``
    is a floating NaN, and a missing path is an error.  ``multi_line`` as in
    ``read_csv_strings``."""
    return (spark.read.options(**_TEXT_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("nullValue", READ_NULL_MARK).option("emptyValue", "").option("nanValue", "NaN")
            .option("mode", "PERMISSIVE").schema(schema).csv(path))
