"""Landed tab-separated files, read from a binary file listing (path, modificationTime, length, content).

Each file is parsed where it lies, by the task holding its row; lines leave in
bounded Arrow batches.  A file whose header differs from the expected columns is
rejected whole and reported, never loaded.  Every line carries its place and
what is wrong with it, so one pass serves the rows and the problem report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import ship_package
from riskframe.sources import quoting

BATCH_ROWS = 8192
#: Problems of landed files and lines.
HEADER, SHORT, LONG, OPEN = "header_mismatch", "missing_fields", "extra_fields", "unclosed_quote"


def _text(content: bytes) -> str:
    return content.decode("utf-8", errors="replace").removeprefix("\ufeff")


def _header(text: str) -> list[str]:
    return text.split("\n", 1)[0].removesuffix("\r").split("\t")


def header_status(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """(path, accepted, reason, header) per file; only the first line of each file is read."""
    expected = list(expected)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            out = {"path": [], "accepted": [], "reason": [], "header": []}
            for path, content in zip(paths, contents):
                head = content.split(b"\n", 1)[0] if content is not None else b""
                header = _header(_text(head)) if content is not None else []
                ok = header == expected
                if content is None:
                    reason = "no content"
                elif ok:
                    reason = "accepted"
                elif len(header) != len(expected):
                    reason = f"header has {len(header)} columns, expected {len(expected)}"
                else:
                    bad = [i + 1 for i, (a, b) in enumerate(zip(header, expected)) if a != b]
                    reason = "header differs at columns " + ",".join(map(str, bad))
                out["path"].append(path)
                out["accepted"].append(ok)
                out["reason"].append(reason)
                out["header"].append(header)
            yield pa.RecordBatch.from_pydict(out, schema=_STATUS_ARROW)

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(check, STATUS_SCHEMA)


STATUS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("header", T.ArrayType(T.StringType())),
])
_STATUS_ARROW = pa.schema([("path", pa.string()), ("accepted", pa.bool_()), ("reason", pa.string()),
                           ("header", pa.list_(pa.string()))])


def line_schema(expected: Sequence[str]) -> T.StructType:
    """(path, line, problem, <expected columns as strings>)."""
    return T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.LongType()), T.StructField("problem", T.StringType()),
                         *[T.StructField(c, T.StringType()) for c in expected]])


class LineBatches:
    """Collects parsed data lines and hands them out in bounded Arrow batches."""

    def __init__(self, expected: Sequence[str]):
        self.expected = list(expected)
        self.schema = pa.schema([("path", pa.string()), ("line", pa.int64()), ("problem", pa.string()), *[(c, pa.string()) for c in expected]])
        self.rows: list[list] = []

    def add(self, path: str, line: int, values: list[str], problem: str | None = None) -> None:
        width, found = len(self.expected), len(values)
        if problem is None and found != width:
            problem = SHORT if found < width else LONG
        self.rows.append([path, line, problem, *(v or None for v in values[:width]), *[None] * (width - found)])

    def full(self) -> bool:
        return len(self.rows) >= BATCH_ROWS

    def take(self) -> pa.RecordBatch:
        arrays = [pa.array(column, f.type) for column, f in zip(zip(*self.rows), self.schema)] if self.rows else [pa.array([], f.type) for f in self.schema]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def parse_lines(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Every data line of the files with the expected header, as ``line_schema`` has it.

    Fewer fields than expected pad with NULL, extra fields are dropped, an empty
    field is NULL; values keep case and spaces.  ``line`` is the number of the
    line in which the data line begins, with the header as line 1, and
    ``problem`` tells lines with too few or too many fields and a last line whose
    quoted field never ends; such a field holds the rest of the file.
    """
    return _parse(files, expected, False)


def parse_files(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """As ``parse_lines``, with one more row, without values, for each rejected file."""
    return _parse(files, expected, True)


def _parse(files: DataFrame, expected: Sequence[str], with_rejected: bool) -> DataFrame:
    expected = list(expected)
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_parser(expected, with_rejected), line_schema(expected))


def _parser(expected: list[str], with_rejected: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = LineBatches(expected)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                text = _text(content or b"")
                if content is None or _header(text) != expected:
                    if with_rejected:
                        out.add(path, 1, [], HEADER)
                    continue
                lines = text.removesuffix("\n").split("\n")[1:]
                for number, record, still_open in quoting.data_lines(lines):
                    out.add(path, number + 2, quoting.fields(record), OPEN if still_open else None)
                    if out.full():
                        yield out.take()
        yield out.take()

    return parse


def landed_rows(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """(path, <expected columns as strings>) for every data line of files with the expected header."""
    return parse_lines(files, expected).select("path", *expected)


def file_counts(status: DataFrame) -> DataFrame:
    """One row: accepted and rejected file counts."""
    return status.agg(
        F.count_if(F.col("accepted")).alias("accepted_files"),
        F.count_if(~F.col("accepted")).alias("rejected_files"),
    )
