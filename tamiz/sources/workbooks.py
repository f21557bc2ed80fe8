"""Spreadsheet workbooks (.xlsx): a folder of files read into one table.

Each workbook is a zip of XML parts. Files are listed by Spark's binary-file
source and decoded on the executors, row by row, so a large sheet needs little
memory. The sheet named by the caller, or else the first sheet of the workbook, is read;
its first row is the header. Columns are matched to the
declared schema by name (trimmed, any case); every value is read as text and
cast to the declared type by Spark afterwards. Numbers that the spreadsheet
shows as dates are read as ISO dates, with the time if they have one.
A workbook that lacks a required column fails the job with its path.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"


def _tag(name: str) -> str:
    return f"{{{NS_MAIN}}}{name}"


def _unescape(text: str) -> str:
    """Undo the _xHHHH_ escapes spreadsheets use for characters XML cannot hold."""
    plain = re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m.group(1), 16)), text)
    # Two escapes may stand for one character; half a pair is no character.
    return plain if plain.isascii() else plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _own_text(item: ET.Element) -> str:
    """The text of a shared or inline string: of its runs, without notes on pronunciation."""
    parts = [item, *item.iterfind(_tag("r"))]
    return _unescape("".join(t.text or "" for part in parts for t in part.iterfind(_tag("t"))))


def _date_styles(styles: ET.Element) -> set[str]:
    """Numbers of the cell styles whose number format shows a day or a year."""
    # Built-in formats with a date: 14 to 17 and 22.
    dates = {"14", "15", "16", "17", "22"}
    for custom in styles.iter(_tag("numFmt")):
        # Quoted text, escaped characters and bracketed colours or locales are not part of the pattern.
        pattern = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", custom.get("formatCode", ""))
        if re.search("[dy]", pattern, re.IGNORECASE):
            dates.add(custom.get("numFmtId"))
    cell_styles = styles.find(_tag("cellXfs"))
    return {str(i) for i, x in enumerate(() if cell_styles is None else cell_styles) if x.get("numFmtId") in dates}


def iso_text(moment: dt.datetime) -> str:
    """A date, with the time if it has one."""
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(" ")


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


class Workbook:
    """One .xlsx file, whose sheets are read row by row.

    Held in memory are the packed bytes, the shared strings and one row. ``number_text`` and ``date_text`` say how
    numbers, as stored, and moments become text.
    """

    def __init__(self, content: bytes, number_text: Callable[[str], str] = _unescape,
                 date_text: Callable[[dt.datetime], str] = iso_text):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._number_text, self._date_text = number_text, date_text
        names = set(self._zip.namelist())
        book = ET.fromstring(self._zip.read("xl/workbook.xml"))
        links = ET.fromstring(self._zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in links.iter(f"{{{NS_PKG_REL}}}Relationship")}
        self.sheets = {s.get("name"): targets.get(s.get(f"{{{NS_REL}}}id")) for s in book.iter(_tag("sheet"))}
        if not self.sheets:
            raise ValueError("workbook has no sheet")
        settings = book.find(_tag("workbookPr"))
        self._from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        self._dates = _date_styles(ET.fromstring(self._zip.read("xl/styles.xml"))) if "xl/styles.xml" in names else set()
        self._shared = ([_own_text(item) for item in self._elements("xl/sharedStrings.xml", "si")]
                        if "xl/sharedStrings.xml" in names else [])

    def _elements(self, part: str, name: str) -> Iterator[ET.Element]:
        """The elements ``name`` below the outermost ones of a part, each forgotten after its turn."""
        with self._zip.open(part) as file:
            open_elements: list[ET.Element] = []
            for event, element in ET.iterparse(file, events=("start", "end")):
                if event == "start":
                    open_elements.append(element)
                    continue
                open_elements.pop()
                if element.tag == _tag(name):
                    yield element
                    if open_elements:
                        open_elements[-1].remove(element)

    def _moment(self, days: float) -> dt.datetime:
        # The 1900 calendar counts a 29 February 1900, which never was, so earlier days are one further on.
        start = dt.datetime(1904, 1, 1) if self._from_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
        return start + dt.timedelta(milliseconds=round(days * 86_400_000))

    def _cell_text(self, cell: ET.Element) -> str | None:
        kind = cell.get("t")
        if kind == "inlineStr":
            inline = cell.find(_tag("is"))
            return None if inline is None else _own_text(inline)
        value = cell.findtext(_tag("v"))
        if not value:
            return None
        if kind == "s":
            return self._shared[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind not in (None, "n"):
            return _unescape(value)
        # Spreadsheets show no date for numbers outside the years 1900 to 9999.
        if cell.get("s") in self._dates and 0 <= float(value) < 2_957_000:
            return self._date_text(self._moment(float(value)))
        return self._number_text(value)

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        """Number and cell texts of every stored row of a sheet. Rows that were left out have no entry."""
        target = self.sheets[sheet]
        if not target:
            raise ValueError(f"sheet {sheet!r} has no content")
        number = 0
        for row in self._elements(target.lstrip("/") if target.startswith("/") else f"xl/{target}", "row"):
            number = int(row.get("r", number + 1))
            values: list[str | None] = []
            for i, cell in enumerate(row.iterfind(_tag("c"))):
                column = _column_index(cell.get("r", "")) if cell.get("r") else i
                values += [None] * (column - len(values))
                values.append(self._cell_text(cell))
            yield number, values


#: Rows that a task hands over at once.
ROWS_AT_ONCE = 10_000


def _decoder(columns: list[str], required: list[str], sheet_name: str | None):
    def frames(path: str, content: bytes) -> Iterator[pd.DataFrame]:
        book = Workbook(content)
        sheet = sheet_name if sheet_name is not None else next(iter(book.sheets))
        if sheet not in book.sheets:
            raise ValueError(f"no sheet named {sheet!r}; sheets are {list(book.sheets)}")
        rows = (values for _, values in book.rows(sheet))
        header = [(h or "").strip().lower() for h in next(rows, [])]
        missing = [c for c in required if c.lower() not in header]
        if missing:
            raise ValueError(f"missing required columns {missing}")
        places = [header.index(c.lower()) if c.lower() in header else None for c in columns]
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pd.DataFrame([[r[p] if p is not None and p < len(r) else None for p in places] + [path, sheet]
                                for r in some], columns=[*columns, "source_path", "sheet_name"], dtype=object)

    def run(batches):
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                try:
                    yield from frames(path, bytes(content))
                except (KeyError, ValueError) as exc:
                    raise ValueError(f"{path}: {exc}") from exc
    return run


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, required: list[str] | None = None,
                   sheet_name: str | None = None) -> DataFrame:
    """All ``.xlsx`` workbooks below ``path`` as one table of ``schema``, plus source_path and sheet_name.

    ``required`` columns (default: all of ``schema``) must be in every
    workbook's header; other declared columns may be missing and read as NULL.
    """
    columns = [f.name for f in schema.fields]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    text_schema = ", ".join(f"`{c}` string" for c in columns) + ", source_path string, sheet_name string"
    raw = files.mapInPandas(_decoder(columns, required if required is not None else columns, sheet_name),
                            text_schema)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                      "source_path", "sheet_name")
