"""Workbook intake: named or first sheet, declared schema, required columns, awkward text."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import types as T

from tamiz.sources.workbooks import read_workbooks
from xlsx_files import workbook_bytes

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("user_id", "tweet_id", "tweet_text", "class")])

# Made-up posts for the test, with awkward characters.
POSTS = [["user_id", "Tweet_ID ", "tweet_text", "class", "extra"],
         ["1184409723310000001.0", "7", 'comillas "así", coma', "anorexia", "x"],
         ["2", None, "línea\nnueva y emoji 😀 y ctrl \x07 y _x0041_ literal", "control", None],
         ["3", "9", "  espacios  ", None, "y"]]


def _write(path, sheets):
    with open(path, "wb") as fh:
        fh.write(workbook_bytes(sheets))


def test_first_and_named_sheet(spark, out_dir):
    os.makedirs(out_dir, exist_ok=True)
    _write(f"{out_dir}/a.xlsx", [("datos", POSTS), ("notas", [["otra"], ["cosa"]])])
    _write(f"{out_dir}/b.xlsx", [("portada", [["user_id"], ["0"]]), ("datos", POSTS[:2])])
    first = read_workbooks(spark, out_dir, SCHEMA, required=["user_id"]).collect()
    assert sorted(r.sheet_name for r in first) == ["datos"] * 3 + ["portada"]
    rows = {r.user_id: r for r in first if r.sheet_name == "datos"}
    assert rows["2"].tweet_text == POSTS[2][2]
    assert rows["1184409723310000001.0"].tweet_id == "7"
    assert rows["3"].tweet_text == "  espacios  " and rows["3"]["class"] is None
    named = read_workbooks(spark, out_dir, SCHEMA, sheet_name="datos").collect()
    assert len(named) == 4


def test_missing_required_column_fails(spark, out_dir):
    os.makedirs(out_dir, exist_ok=True)
    _write(f"{out_dir}/c.xlsx", [("datos", [["user_id", "tweet_text"], ["1", "hola"]])])
    with pytest.raises(Exception, match="missing required columns"):
        read_workbooks(spark, out_dir, SCHEMA).collect()


def _workbook_with_dates(calendar: str) -> bytes:
    """A made-up workbook whose cells are numbers in styles 0 (general), 1 (date), 2 (date and time) and 3 (weight)."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    styles = (f'<styleSheet {main}><numFmts><numFmt numFmtId="164" formatCode="[$-40A]dd/mm/yyyy\\ hh:mm"/>'
              '<numFmt numFmtId="165" formatCode="0.0&quot; dry kg&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
              '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
    names = "".join(f'<c t="inlineStr"><is><t>{n}</t></is></c>' for n in ("n", "day", "moment", "weight"))
    rows = [(1, 45292, 45292.75, 45292), (2, 1, 61, 0.5)]
    cells = "".join("<row>" + "".join(f'<c s="{s}"><v>{v}</v></c>' for s, v in enumerate(r)) + "</row>" for r in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook_bytes([("datos", [])]))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            part = old.read(name).decode()
            part = part.replace("<sheets>", f"<workbookPr {calendar}/><sheets>")
            new.writestr(name, part.replace("<sheetData>", f"<sheetData><row>{names}</row>{cells}"))
        new.writestr("xl/styles.xml", styles)
    return out.getvalue()


@pytest.mark.parametrize("calendar, days", [("", ["2024-01-01", "1900-01-01", "1900-03-01"]),
                                            ('date1904="1"', ["2028-01-02", "1904-01-02", "1904-03-02"])])
def test_date_cells_fit_declared_dates(spark, out_dir, calendar, days):
    os.makedirs(out_dir, exist_ok=True)
    with open(f"{out_dir}/d.xlsx", "wb") as file:
        file.write(_workbook_with_dates(calendar))
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("day", T.DateType()),
                           T.StructField("moment", T.TimestampNTZType()), T.StructField("weight", T.DoubleType())])
    one, two = read_workbooks(spark, out_dir, schema).orderBy("n").collect()
    first, second, third = map(dt.datetime.fromisoformat, days)
    assert tuple(one)[:4] == (1, first.date(), first.replace(hour=18), 45292.0)
    assert tuple(two)[:4] == (2, second.date(), third, 0.5)
