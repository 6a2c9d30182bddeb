"""Spreadsheet workbooks (zipped XML) read from a binary file listing, in parallel by file.

A workbook cannot be split, so the unit of parallelism is the file: the task
holding a file's row opens the zip with the standard library, streams the
sheet's rows with ``iterparse`` and emits bounded Arrow batches.  Shared
strings are held per file; rows are released as they are read.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.parsing import normalize_sheet_date
from riskframe.session import ship_package
from riskframe.spec import CREDIT, PortfolioSpec

BATCH_ROWS = 8192
DEFAULT_SHEET = "Sheet1"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number (A = 1, Z = 26, AF = 32)."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem) -> str:
    """Text of a string item: its own ``t`` or the concatenated ``t`` of its rich-text runs."""
    parts = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for sub in child:
                if _local(sub.tag) == "t":
                    parts.append(sub.text or "")
    return "".join(parts)


#: What the parts of a damaged workbook raise.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ValueError, ET.ParseError, IndexError, NotImplementedError)


class Workbook:
    """The parts of one workbook needed to read a sheet."""

    def __init__(self, content: bytes, sheet: str = DEFAULT_SHEET):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        root = ET.fromstring(self.zip.read("xl/workbook.xml"))
        self.sheets = []
        for elem in root.iter():
            if _local(elem.tag) == "sheet":
                self.sheets.append((elem.get("name"), elem.get(f"{{{_REL_NS}}}id")))
        if not self.sheets:
            raise ValueError("workbook lists no sheet")
        rels = {}
        rels_name = "xl/_rels/workbook.xml.rels"
        if rels_name in self.zip.namelist():
            for elem in ET.fromstring(self.zip.read(rels_name)).iter():
                if _local(elem.tag) == "Relationship":
                    rels[elem.get("Id")] = elem.get("Target")
        names = [n for n, _ in self.sheets]
        self.sheet = sheet if sheet in names else names[0]
        rid = dict(self.sheets)[self.sheet]
        target = rels.get(rid, "")
        self.part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        self.shared = []
        if "xl/sharedStrings.xml" in self.zip.namelist():
            for _, elem in ET.iterparse(io.BytesIO(self.zip.read("xl/sharedStrings.xml"))):
                if _local(elem.tag) == "si":
                    self.shared.append(_text_of(elem))
                    elem.clear()

    def _value(self, cell) -> str:
        kind = cell.get("t")
        if kind == "inlineStr":
            for child in cell:
                if _local(child.tag) == "is":
                    return _text_of(child)
            return ""
        raw = ""
        for child in cell:
            if _local(child.tag) == "v":
                raw = child.text or ""
        if kind == "s" and raw != "":
            try:
                return self.shared[int(raw)]
            except (ValueError, IndexError):
                return ""
        return raw

    def unpack(self) -> None:
        """Reads the sheet's part to the end, which fails where it is missing or its bytes are damaged."""
        with self.zip.open(self.part) as part:
            while part.read(1 << 20):
                pass

    def dimension(self) -> str | None:
        for _, elem in ET.iterparse(self.zip.open(self.part), events=("start",)):
            name = _local(elem.tag)
            if name == "dimension":
                return elem.get("ref")
            if name == "sheetData":
                return None
        return None

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """(row number, {column number: text}) per row element, streaming."""
        last_row = 0
        for _, elem in ET.iterparse(self.zip.open(self.part)):
            if _local(elem.tag) != "row":
                continue
            r = elem.get("r")
            last_row = int(r) if r and r.isdigit() else last_row + 1
            cells, col = {}, 0
            for cell in elem:
                if _local(cell.tag) != "c":
                    continue
                m = _CELL_REF.match(cell.get("r") or "")
                col = column_number(m.group(1)) if m else col + 1
                cells[col] = self._value(cell)
            yield last_row, cells
            elem.clear()


def _range_end(ref: str | None) -> tuple[int | None, int | None]:
    """(end row, end column) of a range such as ``A1:AF161``."""
    if not ref:
        return None, None
    m = _CELL_REF.match(ref.split(":")[-1].replace("$", ""))
    if not m:
        return None, None
    return int(m.group(2)), column_number(m.group(1))


INSPECTION_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("sheets", T.ArrayType(T.StringType())),
    T.StructField("sheet", T.StringType()), T.StructField("dimension", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("column_count", T.LongType()),
    T.StructField("headers", T.ArrayType(T.StringType())), T.StructField("headers_match", T.BooleanType()),
])
_INSPECTION_ARROW = pa.schema([
    ("path", pa.string()), ("sheets", pa.list_(pa.string())), ("sheet", pa.string()), ("dimension", pa.string()),
    ("row_count", pa.int64()), ("column_count", pa.int64()), ("headers", pa.list_(pa.string())),
    ("headers_match", pa.bool_()),
])


def _inspect_one(path: str, content: bytes, expected: list[str], sheet: str) -> dict:
    try:
        book = Workbook(content, sheet)
        ref = book.dimension()
        end_row, end_col = _range_end(ref)
        header_cells = {}
        for number, cells in book.rows():
            if number == 1:
                header_cells = cells
            break
        headers = [header_cells[k] for k in sorted(header_cells)]
        return {"path": path, "sheets": [n for n, _ in book.sheets], "sheet": book.sheet, "dimension": ref,
                "row_count": end_row, "column_count": end_col if end_col is not None else len(headers),
                "headers": headers, "headers_match": headers == expected}
    except _DAMAGE:
        return {"path": path, "sheets": None, "sheet": None, "dimension": None, "row_count": None,
                "column_count": 0, "headers": None, "headers_match": False}


def inspect_workbooks(files: DataFrame, expected: Sequence[str], sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per file: sheets, chosen sheet, declared range, row and column counts, header row, header match.

    Reads the workbook part list, the declared range and row 1 only.
    """
    expected = list(expected)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_inspect_one(p, c, expected, sheet) for p, c in
                    zip(batch.column("path").to_pylist(), batch.column("content").to_pylist())]
            yield pa.RecordBatch.from_pylist(rows, schema=_INSPECTION_ARROW)

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(run, INSPECTION_SCHEMA)


#: Kinds of rows that a decoded workbook gives.
ROW, END, UNREADABLE, BROKEN = "row", "end", "unreadable_workbook", "broken_sheet"


def read_workbooks(files: DataFrame, columns: Sequence[str] = CREDIT.raw_columns, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """(path, row_number, kind, <columns>): the sheet rows of all workbooks and what is wrong with them, in one pass.

    ``row``: a sheet row after the header, values as stored text.  A cell goes to
    the position of its column letters; cells past the sheet's column count are
    dropped; positions without a cell are "".

    ``end``: one for each sheet that could be opened; ``row_number`` counts its rows.
    ``broken_sheet``: the sheet's XML breaks off; ``row_number`` is that of the last
    row complete before, the header included, or NULL.  The rows until then stand.
    ``unreadable_workbook``: no sheet can be found and unpacked; there are no rows.
    """
    columns = list(columns)
    width = len(columns)
    arrow_schema = pa.schema([("path", pa.string()), ("row_number", pa.int64()), ("kind", pa.string()), *[(c, pa.string()) for c in columns]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush():
            arrays = [pa.array(v, f.type) for v, f in zip(zip(*rows), arrow_schema)] if rows else [pa.array([], f.type) for f in arrow_schema]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                none, last, n = (None,) * width, None, 0
                try:
                    book = Workbook(content or b"", sheet)
                    book.unpack()
                except _DAMAGE:
                    rows.append((path, None, UNREADABLE, *none))
                    continue
                try:
                    _, end_col = _range_end(book.dimension())
                    use = None if end_col is None else min(end_col, width)
                    for number, cells in book.rows():
                        last = number
                        if number == 1:
                            use = min(len(cells), width) if use is None else use
                            continue
                        rows.append((path, number, ROW, *(cells.get(i, "") if i <= (width if use is None else use) else "" for i in range(1, width + 1))))
                        n += 1
                        if len(rows) >= BATCH_ROWS:
                            yield flush()
                except _DAMAGE:
                    rows.append((path, last, BROKEN, *none))
                rows.append((path, n, END, *none))
        yield flush()

    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("row_number", T.LongType()), T.StructField("kind", T.StringType())] +
                          [T.StructField(c, T.StringType()) for c in columns])
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(run, schema)


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """(path, row_number, <columns>) of what ``read_workbooks`` gives."""
    return decoded.where(F.col("kind") == ROW).drop("kind")


def workbook_rows(files: DataFrame, columns: Sequence[str] = CREDIT.raw_columns, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """(path, row_number, <columns>) for every sheet row after the header."""
    return sheet_rows(read_workbooks(files, columns, sheet))


def file_key(path: str = "path") -> Column:
    """A folder name for a file: its name and a digest of its full path, as two folders may hold one name."""
    return F.concat(F.regexp_extract(F.col(path), r"([^/]+)$", 1), F.lit("-"), F.substring(F.sha2(F.col(path), 256), 1, 12))


def normalize_dates(rows: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Sheet rows with the date columns written as ``yyyy-MM-dd`` where they can be read."""
    return rows.withColumns({c: normalize_sheet_date(c) for c in spec.date_columns})


def write_tsv(decoded: DataFrame, output: str, columns: Sequence[str] = CREDIT.raw_columns, by: str = "workbook") -> None:
    """One UTF-8 tab-separated file per workbook (folder ``<by>=<file name>-<digest of its path>``), with a header.

    Takes what ``read_workbooks`` gives, also when stored in between.  Rows go by
    workbook, which a sheet's size bounds, and keep their order.  A workbook
    without rows gets a file with the header alone.  Only the folders of the
    workbooks written are replaced.  Double quotes quote fields, doubled inside;
    values are not trimmed.
    """
    named = decoded.withColumn(by, file_key())
    rows = named.where(F.col("kind") == ROW).repartition(by).sortWithinPartitions(by, "row_number")
    (rows.select(by, *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by)
     .option("sep", "\t").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("encoding", "UTF-8").csv(output))
    empty = named.where((F.col("kind") == END) & (F.col("row_number") == 0)).select(by, F.lit("\t".join(columns)).alias("value"))
    empty.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).text(output)
