"""Sources and sinks: CSV round trips, typed reads, workbooks, JDBC, table writers."""

from __future__ import annotations

import io
import math
import os
import zipfile

import pytest
from pyspark.errors import AnalysisException

from rowsmith.plans import bookings as B
from rowsmith.sources import csv as C
from rowsmith.sources.tables import (
    append_conformed, merge_by_key, overwrite_partitions, recreate_and_load, scan_table,
)
from rowsmith.sources.workbooks import (
    SharedStrings, column_index, date_text, read_typed_workbooks, read_workbooks, shows_date, wanted_rows,
)


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # text made up for the test: spaces, commas, quotes, line breaks, empty and NULL
    rows = [(" padded ", "a,b", 'say "hi"', "двa"), ("", None, "line\nbreak", " "), (None, "", "x", "y")]
    df = spark.createDataFrame(rows * 2, "c1 string, c2 string, c3 string, c4 string")
    path = os.path.join(scratch_dir, "csv")
    C.write_csv(df, path, files=3)
    back = C.read_csv_strings(spark, path, columns=["c1", "c2", "c3", "c4"], multi_line=True)
    assert back.columns == ["c1", "c2", "c3", "c4"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows * 2, key=str)


def test_typed_csv_read(spark, scratch_dir):
    df = spark.createDataFrame([(1, "2024-01-01", "A", 10, float("nan"), "USD"),
                                (None, None, "B", None, None, None)], B.BOOKING_SCHEMA)
    path = os.path.join(scratch_dir, "bookings_csv")
    C.write_csv(df, path)
    back = sorted(C.read_csv_typed(spark, path, B.BOOKING_SCHEMA).collect(), key=lambda r: r.room_type)
    assert back[0].client_id == 1 and math.isnan(back[0].booking_cost)
    assert back[1].client_id is None and back[1].booking_cost is None and back[1].currency is None
    with pytest.raises(AnalysisException):
        C.read_csv_typed(spark, os.path.join(scratch_dir, "missing.csv"), B.BOOKING_SCHEMA).collect()


def _xlsx(rows_xml: str, shared: list[str] | None = None, styles: str = "", settings: str = "") -> bytes:
    """A tiny hand-built workbook; cells may use shared or inline strings."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{ns}" xmlns:r="{rel}">{settings}<sheets>'
                           f'<sheet name="Journal" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="x" Target="worksheets/sheetA.xml"/></Relationships>',
        "xl/worksheets/sheetA.xml": f'<worksheet xmlns="{ns}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    if styles:
        parts["xl/styles.xml"] = f'<styleSheet xmlns="{ns}">{styles}</styleSheet>'
    if shared is not None:
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{ns}">{items}</sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_workbooks_read_sparse_shared_and_inline_cells(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "books", "sub"))
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    body = ('<row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2"><v>5</v></c></row>'
            '<row r="4"><c r="B4" t="inlineStr"><is><t>Иванов</t></is></c></row>'
            '<row r="5"><c r="C5" t="inlineStr"><is><t></t></is></c></row>')
    with open(os.path.join(scratch_dir, "books", "sub", "j1.xlsx"), "wb") as fh:
        fh.write(_xlsx(header + body, ["subject_code", "student", "grade", "M-1"]))
    with open(os.path.join(scratch_dir, "books", "j2.xlsx"), "wb") as fh:
        fh.write(_xlsx(header + '<row r="3"><c r="A3" t="s"><v>3</v></c></row>',
                       ["subject_code", "student", "grade", "P-2"]))
    got = sorted(map(tuple, read_workbooks(spark, os.path.join(scratch_dir, "books"),
                                           ["subject_code", "student", "grade"]).collect()))
    assert got == [("j2.xlsx", 3, "P-2", None, None), ("sub/j1.xlsx", 2, "M-1", None, "5"),
                   ("sub/j1.xlsx", 4, None, "Иванов", None)]
    assert column_index("A") == 0 and column_index("Z") == 25 and column_index("AB") == 27


STYLES = ('<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yy"/>'
          '<numFmt numFmtId="165" formatCode="0.00&quot; days&quot;"/></numFmts>'
          '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>')


def test_typed_cells_keep_dates_apart_from_numbers(spark, scratch_dir):
    from pyspark.sql.types import StructType

    header = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{n}</t></is></c>' for c, n in zip("ABCDE", ["no", "day", "at", "ok", "x"]))
    rows = [
        '<c r="A2"><v>7</v></c><c r="B2" s="1"><v>45352</v></c><c r="C2" s="2"><v>45352.75</v></c>'
        '<c r="D2" t="b"><v>1</v></c><c r="E2"><v>0.10000000149011612</v></c>',
        '<c r="A3"><v>7.0</v></c><c r="B3" t="str"><v>03-01-2024 00:00:00</v></c><c r="D3" t="e"><v>#N/A</v></c>'
        '<c r="E3" t="str"><v>-Infinity</v></c>',
        '<c r="A4"><v>7.5</v></c><c r="B4" s="3"><v>45352</v></c><c r="C4" t="d"><v>2024-03-01T18:00:00</v></c>',
    ]
    xml = f'<row r="1">{header}</row>' + "".join(f'<row r="{i}">{r}</row>' for i, r in enumerate(rows, 2))
    os.makedirs(os.path.join(scratch_dir, "typed"))
    with open(os.path.join(scratch_dir, "typed", "t.xlsx"), "wb") as fh:
        fh.write(_xlsx(xml, styles=STYLES))
    schema = StructType.fromDDL("no int, day date, at timestamp, ok boolean, x float, absent string")
    got = {r.row_index: r for r in read_typed_workbooks(spark, os.path.join(scratch_dir, "typed"), schema).selectExpr(
        "row_index", "no", "string(day)", "string(at)", "ok", "double(x)", "absent").collect()}
    assert tuple(got[2])[1:] == (7, "2024-03-01", "2024-03-01 18:00:00", True, 0.10000000149011612, None)
    assert tuple(got[3])[1:] == (7, "2024-03-01", None, None, -math.inf, None)
    # A day number in a plain number format is no date, and 7.5 is no whole number.
    assert tuple(got[4])[1:] == (None, None, "2024-03-01 18:00:00", None, None, None)


def test_day_numbers_and_formats():
    assert [date_text(n) for n in ("1", "59", "61", "45352.5", "1e9")] == [
        "1900-01-01", "1900-02-28", "1900-03-01", "2024-03-01 12:00:00", "1e9"]
    assert date_text("0", from_1904=True) == "1904-01-01" and date_text("43890", from_1904=True) == "2024-03-01"
    dates = ["m/d/yy", "[$-409]h:mm AM/PM;@", "yyyy\\-mm\\-dd"]
    numbers = ["General", "0.00E+00", '0" days"', "[Red]#,##0", "[h]:mm:ss", "_-* #,##0_-", "\\d0"]
    assert all(map(shows_date, dates)) and not any(map(shows_date, numbers))


def test_a_long_sheet_is_read_row_by_row_and_its_strings_leave_memory():
    import tracemalloc

    n = 60_000
    xml = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>' + "".join(
        f'<row r="{i}"><c r="A{i}" t="s"><v>{i - 1}</v></c></row>' for i in range(2, n + 2))
    book = io.BytesIO(_xlsx(xml, ["name", *(f"text {i} " + "x" * 300 for i in range(n))], settings='<workbookPr date1904="1"/>'))
    strings = SharedStrings(zipfile.ZipFile(book), in_memory=1 << 16)
    assert strings.get(5) == "text 4 " + "x" * 300 and strings.file._rolled
    del xml, strings
    tracemalloc.start()
    total = sum(len(value) for _, value in wanted_rows(book, ["name"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The sheet and its strings take well over 100 MB as objects.
    assert total > 300 * n and peak < 90 << 20


def test_table_writers(spark, scratch_dir):
    schema = "k long, v string, p int"
    path = os.path.join(scratch_dir, "t")
    overwrite_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), path, ["p"])
    overwrite_partitions(spark.createDataFrame([(3, "c", 2)], schema), path, ["p"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 3]
    assert scan_table(spark, path, "p", 1).count() == 1
    typed = recreate_and_load(spark.createDataFrame([("7", "x")], "k string, v string"),
                              os.path.join(scratch_dir, "typed"),
                              spark.createDataFrame([], "k long, v string, extra double").schema)
    assert typed.dtypes == [("k", "bigint"), ("v", "string"), ("extra", "double")]
    append_conformed(spark.createDataFrame([("x", "8")], "v string, k string"), os.path.join(scratch_dir, "typed"))
    assert sorted(r.k for r in spark.read.parquet(os.path.join(scratch_dir, "typed")).collect()) == [7, 8]


def test_merge_by_key_keeps_existing_and_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "m")
    merge_by_key(spark.createDataFrame([(1, "old")], "id long, v string"), path, ["id"])
    new = spark.createDataFrame([(1, "new"), (2, "two"), (2, "two-b")], "id long, v string")
    first = sorted(map(tuple, merge_by_key(new, path, ["id"]).collect()))
    second = sorted(map(tuple, merge_by_key(new, path, ["id"]).collect()))
    assert first == second and first[0] == (1, "old") and [r[0] for r in first] == [1, 2]


def test_quoted_line_breaks_survive_both_readers(spark, scratch_dir):
    from pyspark.sql.types import StringType, StructField, StructType

    from rowsmith.sources import csv

    rows = [("1", "a\nb"), ("2", "c")]
    csv.write_csv(spark.createDataFrame(rows, "id string, note string"), scratch_dir + "/notes")
    schema = StructType([StructField("id", StringType()), StructField("note", StringType())])
    for back in (csv.read_csv_strings(spark, scratch_dir + "/notes"),
                 csv.read_csv_typed(spark, scratch_dir + "/notes", schema)):
        assert sorted(map(tuple, back.collect())) == rows


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_routing_again_empties_bands_without_rows(spark, scratch_dir, mode):
    from rowsmith.sources.tables import write_routed

    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        films = spark.createDataFrame([(1, "old"), (2, "new")], "movie_id int, band string")
        write_routed(films, scratch_dir + "/bands", "band")
        write_routed(films.where("movie_id = 2"), scratch_dir + "/bands", "band")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [r.movie_id for r in spark.read.parquet(scratch_dir + "/bands").collect()] == [2]
