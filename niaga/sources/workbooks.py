"""Read many ``.xlsx`` workbooks into one cell table.

``binaryFile`` lists the workbooks and spreads them over tasks, which load
them where they are parsed; each task opens its workbooks with
``zipfile`` and ``xml.etree`` (no spreadsheet library is needed) and emits
one row per non-empty cell: (file_name, sheet, row, col, value), with rows
and columns 0-based and every value as text. Shared strings, inline
strings, rich-text runs and numbers (as written in the file) are read. A
number with a date format gives ``yyyy-MM-dd``, with the time if it has one.
Sheets are parsed row by row and each row is freed after use, so a task holds
a workbook's file and its shared strings, but no sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from itertools import islice
from typing import IO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from niaga import schemas

# Task code of this module travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")
# The built-in number formats that show a date.
_DATE_FORMATS = {14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 52, 53, 54, 57, 58}
# What a format code shows as it is: quoted text, escaped characters, and colours or locales in brackets.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\[[^\]]*\]')


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _tag(name: str) -> str:
    return f"{{{_NS['m']}}}{name}"


def _text(el) -> str:
    """Text of a string item: a plain <t>, or the concatenated <r><t> runs."""
    return "".join(t.text or "" for t in el.iter(_tag("t")))


def _date_styles(styles: ET.Element) -> set[int]:
    """The cell styles whose number format shows a day or a year."""
    dates = set(_DATE_FORMATS)
    for f in styles.findall("m:numFmts/m:numFmt", _NS):
        if re.search("[dy]", _LITERAL.sub("", f.get("formatCode", "")), re.IGNORECASE):
            dates.add(int(f.get("numFmtId")))
    return {i for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _date_text(number: str, first_day: dt.datetime) -> str:
    """A day count as text; what is no number or no possible date stays as it is."""
    try:
        when = first_day + dt.timedelta(seconds=round(float(number) * 86400))
    except (ValueError, OverflowError):
        return number
    return when.strftime("%Y-%m-%d" if when.time() == dt.time() else "%Y-%m-%d %H:%M:%S")


def _placed_cells(sheet: IO[bytes]):
    """(row, col, cell) with 0-based places; a row or cell without a reference follows the one before."""
    row, rows = -1, None
    for event, el in ET.iterparse(sheet, ("start", "end")):
        if event == "start":
            rows = el if el.tag == _tag("sheetData") else rows
        elif el.tag == _tag("row"):
            row = int(el.get("r", row + 2)) - 1
            col = -1
            for c in el.findall("m:c", _NS):
                m = _REF.match(c.get("r", ""))
                col = _col_index(m.group(1)) if m else col + 1
                yield row, col, c
            rows.clear()


def _shared_strings(part: IO[bytes]) -> list[str]:
    texts = []
    for _, el in ET.iterparse(part):
        if el.tag == _tag("si"):
            texts.append(_text(el))
            el.clear()
    return texts


def workbook_cells(name: str, data: bytes):
    """Yield (file_name, sheet, row, col, value) for every non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = _shared_strings(z.open("xl/sharedStrings.xml")) if "xl/sharedStrings.xml" in names else []
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", _NS):
                rels[r.get("Id")] = r.get("Target")
        dates = _date_styles(ET.fromstring(z.read("xl/styles.xml"))) if "xl/styles.xml" in names else set()
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        settings = wb.find("m:workbookPr", _NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        first_day = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
        for sh in wb.findall("m:sheets/m:sheet", _NS):
            target = rels.get(sh.get(f"{{{_NS['r']}}}id"), "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            if path not in names:
                continue
            for row, col, c in _placed_cells(z.open(path)):
                kind = c.get("t")
                if kind == "inlineStr":
                    is_el = c.find("m:is", _NS)
                    value = _text(is_el) if is_el is not None else ""
                else:
                    v = c.find("m:v", _NS)
                    if v is None or v.text is None:
                        continue
                    value = shared[int(v.text)] if kind == "s" else v.text
                    if kind in (None, "n") and int(c.get("s", 0)) in dates:
                        value = _date_text(value, first_day)
                if value == "":
                    continue
                yield (name, sh.get("name"), row, col, value)


def _parse(batches):
    cols = ["file_name", "sheet", "row", "col", "value"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            cells = workbook_cells(posixpath.basename(path), bytes(content))
            while rows := list(islice(cells, 100_000)):
                yield pd.DataFrame(rows, columns=cols).astype({"row": "int32", "col": "int32"})


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Cell table of every workbook under ``path`` (recursively) matching ``glob``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_parse, schemas.CELLS)
