"""Uploaded CSV files and workbooks, read from a table that holds their bytes.

A file that can't be used does no harm to the others: it is left out and listed with
the reason. Each file is gone through twice, first to see whether it is
whole and then to hand its rows over a few thousand at a time, so nothing of a damaged file gets
through and a large file needs no more memory than its bytes and one batch of rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.operators.corpus import guess_text_column
from tamiz.profile import DEFAULT_PROFILE, Profile
from tamiz.sources.workbooks import ROWS_AT_ONCE, Workbook

ROWS = "file_id long, row_number int, sheet string, text_column string, contenido string, row_values array<string>, reason string"
_ARROW = pa.schema([("file_id", pa.int64()), ("row_number", pa.int32()), ("sheet", pa.string()), ("text_column", pa.string()),
                    ("contenido", pa.string()), ("row_values", pa.list_(pa.string())), ("reason", pa.string())])


class UnusableFile(ValueError):
    """A file that is left out; the message is the reason."""


def whole_number_text(stored: str) -> str:
    """A stored number as text: whole numbers without a decimal point, others as they are."""
    value = float(stored)
    return str(int(value)) if value.is_integer() and abs(value) < 1e15 else stored


def second_text(moment: dt.datetime) -> str:
    """Date and time to the nearest second."""
    return (moment + dt.timedelta(milliseconds=500)).strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0")


def _csv_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Number and cells of every line that isn't blank."""
    csv.field_size_limit(2**31 - 1)
    with io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="") as text:
        for number, cells in enumerate(filter(None, csv.reader(text)), 1):
            yield number, [c or None for c in cells]


def _open(name: str, content: bytes | None, sheet_name: str | None) -> tuple[str | None, Iterator]:
    """The chosen sheet and the rows of a file."""
    kind = name.lower().rpartition(".")[2]
    if kind not in ("csv", "xlsx"):
        raise UnusableFile("unknown_type")
    if not content:
        raise UnusableFile("no_content")
    if kind == "csv":
        return None, _csv_rows(content)
    book = Workbook(content, whole_number_text, second_text)
    sheet = sheet_name if sheet_name in book.sheets else next(iter(book.sheets))
    return sheet, book.rows(sheet)


def read_upload(name: str, content: bytes | None, sheet_name: str | None = None, text_column: str | None = None,
                profile: Profile = DEFAULT_PROFILE) -> tuple[str | None, str, Iterator[tuple[int, str | None, list]]]:
    """(sheet, text column, data rows) of one file; a row is its number from 1, its text and all its values.

    The sheet and the column are those named exactly so. Without such a sheet the first one is read; without a
    wanted column it is guessed from the header. Raises :class:`UnusableFile`.
    """
    try:
        for _ in _open(name, content, sheet_name)[1]:  # a file may be damaged anywhere
            pass
        sheet, rows = _open(name, content, sheet_name)
        first, header = next(rows, (0, []))
    except UnicodeDecodeError:
        raise UnusableFile("not_utf8") from None
    except UnusableFile:
        raise
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError, OverflowError,
            NotImplementedError, RuntimeError, csv.Error):
        raise UnusableFile("damaged") from None
    header = [h or "" for h in header]
    column = text_column or guess_text_column(header, profile)
    if column not in header:
        raise UnusableFile("no_text_column")
    place = header.index(column)

    def data() -> Iterator[tuple[int, str | None, list]]:
        for number, cells in rows:
            values = [v or None for v in cells[:len(header)]] + [None] * (len(header) - len(cells))
            yield number - first, values[place], values

    return sheet, column, data()


def read_uploads(files: DataFrame) -> DataFrame:
    """Every data row of ``files`` (``file_id``, ``file_name``, ``sheet_name``, ``text_column``, ``content``), texts unchecked.

    Each file also has a row without ``row_number``, whose ``reason`` tells why the file was left out, else NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, name, sheet, column, content = (c[row].as_py() for c in batch.columns)
                reason = None
                try:
                    sheet, column, rows = read_upload(name, content, sheet, column)
                    while some := list(islice(rows, ROWS_AT_ONCE)):
                        at, texts, values = zip(*some)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(x, f.type) for x, f in zip(
                                ([number] * len(at), at, [sheet] * len(at), [column] * len(at), texts, values,
                                 [None] * len(at)), _ARROW)], schema=_ARROW)
                except UnusableFile as problem:
                    reason, sheet, column = str(problem), None, None
                yield pa.RecordBatch.from_pylist(
                    [{"file_id": number, "sheet": sheet, "text_column": column, "reason": reason}], schema=_ARROW)

    return files.select("file_id", "file_name", "sheet_name", "text_column", "content").mapInArrow(run, ROWS)
