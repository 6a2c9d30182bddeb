"""Landed TSV files and generated workbooks parsed on executors. All file contents are made up for the tests."""

import glob
import io
import zipfile

from riskframe.plans import ingest
from riskframe.sources import landing as L
from riskframe.sources import workbooks as W
from riskframe.spec import RAW_COLUMNS

HEADER = "\t".join(RAW_COLUMNS)


def _files(spark, items):
    return spark.createDataFrame([(p, c) for p, c in items], "path string, content binary")


def _line(values):
    return "\t".join(values)


def test_landed_files_header_check_quotes_and_padding(spark):
    row = ["2026", "4"] + [f"v{i}" for i in range(3, 33)]
    quoted = list(row)
    quoted[4] = '"ACME ""NORTE""\tS.A.\nSUR"'  # made-up name with a tab, quotes and a line break
    short = row[:30]
    long = row + ["extra"]
    lone = list(row)
    lone[4] = "one\rfield"
    empty = list(row)
    empty[8] = ""
    good = ("\ufeff" + HEADER + "\r\n" + _line(row) + "\r\n" + _line(quoted) + "\r\n" + _line(short) + "\r\n"
            + _line(long) + "\r\n" + _line(empty) + "\r\n" + _line(lone) + "\r\n").encode("utf-8")
    swapped = list(RAW_COLUMNS)
    swapped[19], swapped[20] = swapped[20], swapped[19]
    bad = ("\t".join(swapped) + "\n" + _line(row) + "\n").encode("utf-8")
    files = _files(spark, [("/in/a.tsv", good), ("/in/b.tsv", bad)])
    status = {r.path: r.accepted for r in L.header_status(files, RAW_COLUMNS).collect()}
    assert status == {"/in/a.tsv": True, "/in/b.tsv": False}
    rows = L.landed_rows(files, RAW_COLUMNS).collect()
    assert len(rows) == 6 and {r.path for r in rows} == {"/in/a.tsv"}
    assert rows[1].NombreCompleto == 'ACME "NORTE"\tS.A.\nSUR'
    assert rows[2].FechaDeCancelacion is None and rows[2].FechaUltimoPagoI is None
    assert rows[3].FechaDeCancelacion == "v32"
    assert rows[4].Sexo is None
    assert rows[5].NombreCompleto == "one\rfield" and rows[5].FechaDeCancelacion == "v32"


def _workbook(sheets, target_prefix="worksheets/", shared=None, rows_xml="", dimension="A1:AF3"):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
             'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        listed = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns}><sheets>{listed}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="{target_prefix}sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       + shared + "</sst>")
        for i in range(len(sheets)):
            dim = f'<dimension ref="{dimension}"/>' if dimension else ""
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{dim}'
                       f"<sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def _header_row():
    cells = "".join(f'<c r="{_col(i)}1" t="inlineStr"><is><t>{n}</t></is></c>' for i, n in enumerate(RAW_COLUMNS, 1))
    return f'<row r="1">{cells}</row>'


def _col(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def test_workbook_cells_by_column_letter(spark):
    shared = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch</t></r></si>"
    data = ('<row r="2"><c r="A2"><v>2026</v></c><c r="C2" t="s"><v>0</v></c><c t="s"><v>1</v></c>'
            '<c r="H2"><v>46142.5</v></c><c r="AF2" t="inlineStr"><is><t>last</t></is></c>'
            '<c r="AG2"><v>dropped</v></c></row><row r="3"></row>')
    book = _workbook(["Resumen", "Datos"], target_prefix="/xl/worksheets/", shared=shared,
                     rows_xml=_header_row() + data)
    files = _files(spark, [("/wb/one.xlsx", book), ("/wb/broken.xlsx", b"not a zip")])
    rows = W.workbook_rows(files).orderBy("row_number").collect()
    assert [r.row_number for r in rows] == [2, 3]
    r = rows[0]
    assert (r.Anio, r.Mes, r.TipoDeRegistro, r.TipoDeSujeto, r.FechaDeNacimiento, r.FechaDeCancelacion) == \
        ("2026", "", "plain", "rich", "46142.5", "last")
    info = {x.path: x for x in W.inspect_workbooks(files, RAW_COLUMNS).collect()}
    one = info["/wb/one.xlsx"]
    assert one.sheets == ["Resumen", "Datos"] and one.sheet == "Resumen"
    assert (one.dimension, one.row_count, one.column_count, one.headers_match) == ("A1:AF3", 3, 32, True)
    broken = info["/wb/broken.xlsx"]
    assert broken.sheets is None and broken.column_count == 0 and broken.headers_match is False


def test_landed_files_are_stored_with_their_problems(spark, tmp_path):
    row = _line(["2026", "4"] + [f"v{i}" for i in range(3, 33)])
    quoted = row.replace("v5", '"two\nlines"')
    good = "\n".join([HEADER, quoted, row + "\textra", "", row[:20], row.replace("v9", '"open'), row]).encode()
    files = _files(spark, [("/in/a.tsv", good), ("/in/b.tsv", b"other\n1\n"), ("/in/c.tsv", None)])
    lines = ingest.ingest_landed(spark, files, list(RAW_COLUMNS), str(tmp_path))
    assert lines.count() == 5
    problems = spark.read.parquet(f"{tmp_path}/problems").collect()
    assert sorted(tuple(p) for p in problems) == [("/in/a.tsv", 4, L.LONG), ("/in/a.tsv", 5, L.SHORT), ("/in/a.tsv", 6, L.SHORT), ("/in/a.tsv", 7, L.OPEN),
                                                  ("/in/b.tsv", 1, L.HEADER), ("/in/c.tsv", 1, L.HEADER)]
    assert {r.path for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {"/in/b.tsv", "/in/c.tsv"}


def test_workbooks_give_rows_and_problems_in_one_pass(spark, tmp_path):
    rows = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c><c r="H{n}"><v>46142</v></c></row>' for n in range(2, 12))
    whole = _workbook(["Datos"], rows_xml=_header_row() + rows)
    cut = _workbook(["Datos"], rows_xml=_header_row() + rows + '<row r="12"><c r="A12"><v>12</c>')
    empty = _workbook(["Datos"], rows_xml=_header_row())
    torn = bytearray(whole)
    at = whole.index(b"<worksheet") + 400
    torn[at:at + 20] = b"x" * 20
    files = _files(spark, [("/wb/whole.xlsx", whole), ("/wb/cut.xlsx", cut), ("/wb/empty.xlsx", empty), ("/wb/torn.xlsx", bytes(torn)), ("/wb/none.xlsx", b"no zip")])
    decoded = ingest.store_workbooks(files, str(tmp_path))
    found = {(r.path, r.kind): r.row_number for r in decoded.where("kind != 'row'").collect()}
    assert found == {("/wb/whole.xlsx", W.END): 10, ("/wb/cut.xlsx", W.BROKEN): 11, ("/wb/cut.xlsx", W.END): 10, ("/wb/empty.xlsx", W.END): 0,
                     ("/wb/torn.xlsx", W.UNREADABLE): None, ("/wb/none.xlsx", W.UNREADABLE): None}
    assert ingest.export_workbooks(decoded, str(tmp_path)).count() == 20
    texts = {}
    for name in glob.glob(f"{tmp_path}/tsv/*/part-*"):
        with open(name, encoding="utf-8") as f:
            texts[name.split("workbook=")[1].split(".xlsx")[0]] = f.read().splitlines()
    assert {k: len(v) for k, v in texts.items()} == {"whole": 11, "cut": 11, "empty": 1}
    assert all(v[0] == HEADER for v in texts.values())
    assert [line.split("\t")[0] for line in texts["whole"][1:]] == [str(n) for n in range(2, 12)]
    assert texts["whole"][1].split("\t")[7] == "2026-04-30"
