"""Read a folder of .xlsx workbooks into rows that remember file and sheet row.

There is no spreadsheet data source in Spark, so files are listed with the
``binaryFile`` source and decoded on the executors (files are read in parallel).
Decoding uses only the standard library: a workbook is a zip of XML parts.  The first
sheet row is the header; sheet rows with no value in the wanted columns are skipped.

A spreadsheet stores a date as a day number.  Only the number format of the cell tells
it from other numbers, so formats are looked up and dates come back as dates.

A sheet can be many times larger than its file.  Rows are decoded one by one and handed
on in batches, and a long table of shared strings moves to an unnamed scratch file of
the task, which is gone when the workbook is read.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import sys
import tempfile
import xml.etree.ElementTree as ET
import zipfile
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowsmith.functions.typed import ISO_TIMES, SHEET_TIMES, typed

_SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_RELATION = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_COLUMN = re.compile(r"[A-Z]+")
# Number formats without a code of their own that show dates or times of day.
DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# What a format code shows literally, colours and conditions; and codes for lengths of time, which are numbers.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')
_LENGTH_OF_TIME = re.compile(r"\[[hms]+\]", re.IGNORECASE)
STRINGS_IN_MEMORY = 32 << 20
BATCH_ROWS = 10_000


def column_index(letters: str) -> int:
    """0-based column number of a column name such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(stream, tag: str, holder: str) -> Iterator[ET.Element]:
    """The ``tag`` elements of ``holder`` one by one, each forgotten when the next is asked for."""
    held = None
    for event, node in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            held = node if node.tag == _SHEET + holder else held
        elif node.tag == _SHEET + tag:
            yield node
            held.clear()


def _text(node: ET.Element) -> str:
    """Plain text or the runs of formatted text; hints on pronunciation are left out."""
    return "".join(t.text or "" for part in node if part.tag in (_SHEET + "t", _SHEET + "r")
                   for t in part.iter(_SHEET + "t"))


class SharedStrings:
    """Strings by number, in one file with an index of where each ends."""

    def __init__(self, book: zipfile.ZipFile, in_memory: int = STRINGS_IN_MEMORY):
        self.file = tempfile.SpooledTemporaryFile(max_size=in_memory)
        self.ends = array("Q", [0])
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                for node in _elements(part, "si", "sst"):
                    self.ends.append(self.ends[-1] + self.file.write(_text(node).encode()))
        self.get = lru_cache(1 << 16)(self._read)

    def _read(self, number: int) -> str:
        self.file.seek(self.ends[number])
        return self.file.read(self.ends[number + 1] - self.ends[number]).decode()


def shows_date(code: str) -> bool:
    """Whether a number format code shows a date or a time of day."""
    return not _LENGTH_OF_TIME.search(code) and bool(re.search("[ymdhs]", _LITERAL.sub("", code), re.IGNORECASE))


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show dates."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    codes = {int(f.get("numFmtId")): f.get("formatCode") or "" for f in styles.iter(_SHEET + "numFmt")}
    formats = [int(x.get("numFmtId") or 0) for x in styles.iterfind(f"{_SHEET}cellXfs/{_SHEET}xf")]
    return {str(i) for i, f in enumerate(formats) if (shows_date(codes[f]) if f in codes else f in DATE_FORMATS)}


def date_text(number: str, from_1904: bool = False) -> str:
    """A day number as ``yyyy-MM-dd``, with the time of day if there is one.

    Days count from 1900 or 1904.  The first count has a 29th of February 1900 that never was, as day 60.
    """
    days = float(number)
    first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30 if days >= 60 else 31)
    try:
        moment = first + dt.timedelta(seconds=round(days * 86400))
    except OverflowError:
        return number
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(" ")


def _sheet_part(book: zipfile.ZipFile, sheet: str | None) -> tuple[str, bool]:
    """The part that holds a sheet (the first one by default), and whether days count from 1904."""
    parts = ET.fromstring(book.read("xl/workbook.xml"))
    sheets = parts.findall(f"{_SHEET}sheets/{_SHEET}sheet")
    chosen = sheets[0] if sheet is None else next(s for s in sheets if s.get("name") == sheet)
    links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in links.findall(f"{_RELATION}Relationship") if r.get("Id") == chosen.get(f"{_LINK}id"))
    settings = parts.find(f"{_SHEET}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target)), from_1904


def iter_sheet_rows(file, sheet: str | None = None) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(sheet_row_number, {column_index: text})`` for each stored row of a workbook.

    Numbers keep their stored form, dates and times are ISO text, truth values are
    ``true`` or ``false``; empty cells and errors are absent.
    """
    with zipfile.ZipFile(file) as book:
        part, from_1904 = _sheet_part(book, sheet)
        strings, dates = SharedStrings(book), _date_styles(book)

        def value_of(cell: ET.Element) -> str | None:
            kind = cell.get("t")
            if kind == "inlineStr":
                held = cell.find(_SHEET + "is")
                return _text(held) if held is not None else None
            value = cell.find(_SHEET + "v")
            if value is None or not value.text or kind == "e":
                return None
            if kind == "s":
                return strings.get(int(value.text))
            if kind == "b":
                return "true" if value.text == "1" else "false"
            if kind == "d":
                return value.text.replace("T", " ")
            if kind in (None, "n") and cell.get("s") in dates:
                return date_text(value.text, from_1904)
            return value.text

        with book.open(part) as rows:
            for place, row in enumerate(_elements(rows, "row", "sheetData"), 1):
                cells: dict[int, str] = {}
                for position, cell in enumerate(row.iterfind(_SHEET + "c")):
                    reference = cell.get("r")
                    value = value_of(cell)
                    if value:
                        cells[column_index(_COLUMN.match(reference)[0]) if reference else position] = value
                yield int(row.get("r") or place), cells


def path_part(uri: str) -> str:
    """The path of a file URI without scheme and authority (``/a/b``)."""
    if "://" in uri:
        rest = uri.split("://", 1)[1]
        uri = rest[rest.find("/"):] if "/" in rest else "/"
    elif uri.startswith("file:"):
        uri = uri[len("file:"):]
    return "/" + uri.lstrip("/")


def workbook_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField("source_file", StringType()), StructField("row_index", LongType())]
                      + [StructField(c, StringType()) for c in columns])


def wanted_rows(file, columns: Sequence[str], sheet: str | None = None) -> Iterator[tuple]:
    """``(sheet_row_number, *values)`` of the columns with these header names, rows without any of them left out."""
    rows = iter_sheet_rows(file, sheet)
    _, header = next(rows, (1, {}))
    places = {name: place for place, name in header.items()}
    for number, cells in rows:
        values = [cells.get(places[c]) if c in places else None for c in columns]
        if any(v is not None for v in values):
            yield number, *values


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str],
                   sheet: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook under ``folder`` (recursively), every cell as text.

    ``source_file`` is the path relative to ``folder``; ``row_index`` is the
    1-based sheet row.  ``columns`` are looked up by header name.
    """
    columns = list(columns)
    # Ship the decoder by value so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    root = folder.rstrip("/")
    root_path = path_part(root)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root).select("path", "content"))
    schema = workbook_schema(columns)
    names = schema.fieldNames()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(source: str, rows: list[tuple]) -> pa.RecordBatch:
            values = [pa.array([source] * len(rows), pa.string()), *(
                pa.array(column, pa.string() if place else pa.int64()) for place, column in enumerate(zip(*rows)))]
            return pa.RecordBatch.from_arrays(values, names=names)

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                full = path_part(path.as_py())
                source = full[len(root_path):].lstrip("/") if full.startswith(root_path) else full
                rows = []
                for row in wanted_rows(pa.BufferReader(content.as_buffer()), columns, sheet):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS:
                        yield batch_of(source, rows)
                        rows = []
                if rows:
                    yield batch_of(source, rows)

    return files.mapInArrow(decode, schema)


def read_typed_workbooks(spark: SparkSession, folder: str, schema: StructType, sheet: str | None = None,
                         times: Sequence[str] = (ISO_TIMES, SHEET_TIMES), pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook with declared types, after ``source_file`` and ``row_index``.

    Date cells and texts in one of the layouts ``times`` give the same date.  A value
    that isn't one of its column's type is NULL.
    """
    rows = read_workbooks(spark, folder, schema.fieldNames(), sheet, pattern)
    return rows.select("source_file", "row_index", *(typed(F.col(f.name), f.dataType, times).alias(f.name) for f in schema))
