"""Reading workbooks: date formats, and cells without references."""

import io
import os
import tracemalloc
import zipfile

from niaga.operators import reports
from niaga.session import fresh_folder
from niaga.sources.workbooks import read_workbook_cells, workbook_cells

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def made_up_workbook(rows: str, settings: str = "") -> bytes:
    """A small workbook made up for these tests; style 1 is a built-in date, 2 and 3 are own formats."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {LINKS}>{settings}<sheets><sheet name="Sheet1" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="a" Target="worksheets/one.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
                                    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
                                    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/one.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_dates_and_missing_references():
    rows = ('<row r="2"><c r="B2" s="1"><v>43836</v></c><c s="2"><v>43836.5</v></c><c s="3"><v>43836</v></c></row>'
            '<row><c><v>7</v></c><c s="1"><v>1e99</v></c></row>')
    got = [cell[2:] for cell in workbook_cells("a.xlsx", made_up_workbook(rows))]
    assert got == [(1, 1, "2020-01-06"), (1, 2, "2020-01-06 12:00:00"), (1, 3, "43836"), (2, 0, "7"), (2, 1, "1e99")]


def test_dates_counted_from_1904():
    data = made_up_workbook('<row><c s="1"><v>42374</v></c></row>', '<workbookPr date1904="1"/>')
    assert [cell[4] for cell in workbook_cells("a.xlsx", data)] == ["2020-01-06"]


def test_report_with_date_cells_loads_with_invoice_dates(spark):
    text = lambda *cells: "<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells) + "</row>"
    rows = (text("Daily sales") + text("Date", "Customer No.", "Customer Name", "Booster A Series 2", "")
            + text("", "", "", "Qty", "amount")
            + '<row><c s="1"><v>43836</v></c><c><v>101</v></c><c t="inlineStr"><is><t>Toko Satu</t></is></c>'
              '<c><v>720</v></c><c><v>30000000</v></c></row>' + text("Grand total", "", "", "720", "30000000"))
    folder = fresh_folder(spark, "workbooks-test")
    os.makedirs(folder)
    with open(f"{folder}/daily_1.xlsx", "wb") as f:
        f.write(made_up_workbook(rows))
    line, = reports.unpivot_direct_report(read_workbook_cells(spark, folder)).collect()
    assert str(line.invoice_date) == "2020-01-06" and line.customer_id == "101"


def test_a_long_sheet_needs_little_memory():
    """Made-up rows; a tree of them would take over 100 MB."""
    data = made_up_workbook("<row><c><v>1</v></c><c><v>2</v></c></row>" * 150_000)
    tracemalloc.start()
    cells = sum(1 for _ in workbook_cells("a.xlsx", data))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cells == 300_000 and peak < 5 << 20
