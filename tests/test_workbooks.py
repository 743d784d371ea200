"""Workbooks made up for these tests, in the forms that office programs write."""

import os
import tempfile
import zipfile

from casemesh.sources.workbooks import workbook_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write(path, sheets, shared=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as book:
        listed = "".join(f'<sheet name="{name}" sheetId="{k}" r:id="x{k}"/>' for k, name in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets>{listed}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="x{k}" Type="{LINKS}/worksheet" Target="{"/xl/" * (k % 2)}worksheets/s{k}.xml"/>' for k in range(len(sheets)))
        book.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{targets}</Relationships>")
        for k, rows in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/s{k}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")


def read(spark, folder):
    return sorted((r.file, r.sheet, r.row_num, r.cells) for r in workbook_rows(spark, folder).collect())


def test_cells_gaps_and_forms(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    long = "长" * 40_000
    write(
        f"{folder}/a b/信 1%20.xlsx",
        {
            "one &amp; two": '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="C1" t="s"><v>0</v></c></row><row r="2"/>'
            '<row r="5"><c r="AB5"><v>44562.5</v></c><c r="AC5" s="3"/></row><row><c t="b"><v>1</v></c><c t="str"><v></v></c></row>',
            "empty": "",
        },
        '<si><t xml:space="preserve"> a\n </t></si><si><r><t>x_x000D_</t></r><r><t>y_x005F_x0041_</t></r><rPh><t>no</t></rPh></si>',
    )
    write(f"{folder}/c.xlsx", {"s": f'<row r="1"><c r="B1" t="inlineStr"><is><t>{long}</t></is></c><c r="C1" t="inlineStr"><is><t/></is></c></row>'})
    open(f"{folder}/notes.txt", "w").close()
    file = "a b/信 1%20.xlsx"
    assert read(spark, folder) == [
        (file, "one & two", 0, ["x\ry_x0041_", None, " a\n "]),
        (file, "one & two", 1, []),
        (file, "one & two", 4, [None] * 27 + ["44562.5"]),
        (file, "one & two", 5, ["1", ""]),
        ("c.xlsx", "s", 0, [None, long, ""]),
    ]


def test_rows_beyond_one_batch(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    write(f"{folder}/many.xlsx", {"s": "".join(f'<row r="{k + 1}"><c><v>{k}</v></c></row>' for k in range(9000))})
    assert [(r[2], r[3]) for r in read(spark, folder)] == [(k, [str(k)]) for k in range(9000)]
