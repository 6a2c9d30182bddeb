"""Delimited text files of any size, whose quoted fields may hold line feeds, read in parallel.

Such a file can't be cut at just any line feed.  Each slice therefore first
reports how it ends if it begins inside a quoted field, and how if outside.
Chained over the slices of a file, these reports tell where each one truly
begins, and then all slices are parsed at once.  Data lines that cross a border
between slices are put together from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir, ship_package
from riskframe.sources import quoting
from riskframe.sources.landing import HEADER, OPEN, LineBatches, line_schema
from riskframe.spec import CREDIT

_SLICES = "path string, start long, lines long, open_if_outside boolean, open_if_inside boolean, ends_if_inside boolean, header string"
_PIECES = "path string, record long, at long, line long, text string"


def read_delimited(spark: SparkSession, path: str | list[str], expected: Sequence[str] = CREDIT.raw_columns, sep: str = "\t") -> DataFrame:
    """Every data line of the files, as ``landing.line_schema`` has it: place, problem and text values.

    Files whose first line isn't the expected header give one row, without
    values, that says so; files without a single byte give none.  A quoted field that never ends would hold the rest of
    its file; its data line keeps only the fields before it and is marked.

    The text is read twice in any case, and once more where a data line crosses a
    border between slices.  The table of slices, one short row each, goes to all
    tasks: at 128 MB a slice, 100 TB make about 800,000 rows.
    """
    expected = list(expected)
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    lines = _lines(spark, path)
    slices = begin_states(lines.mapInArrow(_slice_reports(sep), _SLICES), sep.join(expected)).checkpoint()
    on = ["path", "start"]
    parsed = lines.join(F.broadcast(slices), on).mapInArrow(_parse_slices(expected, sep), line_schema(expected))
    if not slices.where("inside or unclosed").limit(1).count():
        return parsed
    crossing = slices.where("accepted and (inside or ends_open)")
    pieces = lines.join(F.broadcast(crossing), on).mapInArrow(_border_pieces(sep), _PIECES)
    whole = pieces.groupBy("path", "record").agg(F.max("line").alias("line"), F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts"))
    never = slices.where("unclosed").select("path", F.col("start").alias("record"), F.lit(True).alias("unclosed"))
    whole = whole.join(F.broadcast(never), ["path", "record"], "left")
    joined = whole.select("path", "line", F.array_join("texts.text", "\n").alias("text"), F.coalesce("unclosed", F.lit(False)).alias("unclosed"))
    return parsed.unionByName(joined.mapInArrow(_parse_joined(expected, sep), line_schema(expected)))


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines in file order, with the slice that each is read in.

    How files are sliced depends on the number of cores, which may change between
    two passes; a session of its own keeps that number.
    """
    reader = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        reader.conf.set(name, spark.conf.get(name))
    reader.conf.set("spark.sql.files.minPartitionNum", spark.conf.get("spark.sql.files.minPartitionNum", None) or str(spark.sparkContext.defaultParallelism))
    text = reader.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where a new slice begins."""
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = [pc.not_equal(batch.column(c)[1:], batch.column(c)[:-1]) for c in ("path", "start")]
        borders = pc.indices_nonzero(pc.or_(*changed)).to_pylist()
        for a, b in zip([0, *[i + 1 for i in borders]], [*[i + 1 for i in borders], batch.num_rows]):
            yield batch.slice(a, b - a)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """The first row of each slice, and the slice's lines in arrays; these must be used up before the next slice."""
    runs = _runs(batches)
    ahead = next(runs, None)
    while ahead is not None:
        key = tuple(ahead.column(c)[0].as_py() for c in ("path", "start"))
        about = {c: ahead.column(c)[0].as_py() for c in ahead.schema.names if c != "value"}

        def lines() -> Iterator[pa.Array]:
            nonlocal ahead
            while ahead is not None and tuple(ahead.column(c)[0].as_py() for c in ("path", "start")) == key:
                yield ahead.column("value")
                ahead = next(runs, None)

        yield about, lines()


def _text(line: bytes) -> str:
    return line.decode("utf-8", errors="replace")


def _slice_reports(sep: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for about, arrays in _slices(batches):
            n, outside, inside, ends, header = 0, False, True, False, None
            for array in arrays:
                if not n and not about["start"]:
                    header = _text(array[0].as_py()).removeprefix("\ufeff").removesuffix("\r")
                n += len(array)
                # lines without a quote change nothing
                for line in array.filter(pc.match_substring(array, '"')).to_pylist():
                    line = _text(line)
                    outside, inside = quoting.open_after(line, outside, sep), quoting.open_after(line, inside, sep)
                    ends = ends or not inside
            yield pa.RecordBatch.from_pylist([{"path": about["path"], "start": about["start"], "lines": n, "open_if_outside": outside,
                                               "open_if_inside": inside, "ends_if_inside": ends, "header": header}], schema=_SLICES_ARROW)

    return run


_SLICES_ARROW = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lines", pa.int64()), ("open_if_outside", pa.bool_()),
                           ("open_if_inside", pa.bool_()), ("ends_if_inside", pa.bool_()), ("header", pa.string())])


def begin_states(reports: DataFrame, header: str) -> DataFrame:
    """How each slice truly begins and ends.

    Adds ``inside`` (it begins in a quoted field), ``ends_open``, ``record`` (the
    slice where the data line open at its beginning starts), ``first_line``,
    ``accepted`` (its file has the header) and ``unclosed`` (a data line that
    starts here is open at the end of the file).

    A report either keeps the state, turns it round, or sets it whatever it was;
    the last one that sets it and the number of turns since give the state.
    """
    turn = (F.col("open_if_outside") & ~F.col("open_if_inside")).cast("int")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    file = Window.partitionBy("path")
    step = reports.withColumns({"turns": F.sum(turn).over(so_far), "first_line": F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1,
                                "accepted": F.coalesce(F.max("header").over(file) == header, F.lit(False))})
    sets = F.when(F.col("open_if_outside") == F.col("open_if_inside"), F.struct(F.col("open_if_outside").cast("int").alias("to"), "turns"))
    step = step.withColumns({"set": F.last(sets, ignorenulls=True).over(before), "turned": F.coalesce(F.max("turns").over(before), F.lit(0))})
    state = F.coalesce(F.col("set.to"), F.lit(0)) + F.col("turned") - F.coalesce(F.col("set.turns"), F.lit(0))
    step = step.withColumn("inside", state % 2 == 1)
    step = step.withColumn("ends_open", F.when(F.col("inside"), F.col("open_if_inside")).otherwise(F.col("open_if_outside")))
    starts = F.when(F.col("ends_open") & (~F.col("inside") | F.col("ends_if_inside")), F.col("start"))
    step = step.withColumns({"record": F.last(starts, ignorenulls=True).over(before), "last_open": F.max(starts).over(file),
                             "file_open": F.max_by("ends_open", "start").over(file)})
    unclosed = F.col("accepted") & F.col("file_open") & (F.col("start") == F.col("last_open"))
    return step.withColumn("unclosed", F.coalesce(unclosed, F.lit(False))).select(
        "path", "start", "inside", "ends_open", "record", "first_line", "accepted", "unclosed", "last_open", "file_open")


def _parse_slices(expected: list[str], sep: str):
    """The data lines that lie within one slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = LineBatches(expected)
        for about, arrays in _slices(batches):
            if not about["accepted"]:
                if not about["start"]:
                    out.add(about["path"], 1, [], HEADER)
                for _ in arrays:
                    pass
                continue
            lines = (_text(line) for array in arrays for line in array.to_pylist())
            skipped = _skip(lines, about, sep)
            for number, text, still_open in quoting.data_lines(lines, sep):
                if not still_open:
                    out.add(about["path"], about["first_line"] + skipped + number, quoting.fields(text, sep))
                if out.full():
                    yield out.take()
        yield out.take()

    return run


def _skip(lines: Iterator[str], about: dict, sep: str, seen: list[str] | None = None) -> int:
    """Passes over the header, or the end of a data line from an earlier slice, and returns the number of lines."""
    n, inside = 0, about["inside"]
    if not about["start"]:
        next(lines)
        return 1
    while inside and (line := next(lines, None)) is not None:
        inside = quoting.open_after(line, inside, sep)
        n += 1
        if seen is not None:
            seen.append(line)
    return n


def _border_pieces(sep: str):
    """The pieces of data lines that cross into another slice, but for those after a quote that never closes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for about, arrays in _slices(batches):
            lines, seen, out = (_text(line) for array in arrays for line in array.to_pylist()), [], []
            never = about["file_open"] and about["record"] == about["last_open"]
            skipped = _skip(lines, about, sep, None if never else seen)
            if about["inside"] and not never:
                out.append({"path": about["path"], "record": about["record"], "at": about["start"], "line": None, "text": "\n".join(seen)})
            for number, text, still_open in quoting.data_lines(lines, sep):
                if still_open:
                    out.append({"path": about["path"], "record": about["start"], "at": about["start"], "line": about["first_line"] + skipped + number, "text": text})
            yield pa.RecordBatch.from_pylist(out, schema=_PIECES_ARROW)

    return run


_PIECES_ARROW = pa.schema([("path", pa.string()), ("record", pa.int64()), ("at", pa.int64()), ("line", pa.int64()), ("text", pa.string())])


def _parse_joined(expected: list[str], sep: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = LineBatches(expected)
        for batch in batches:
            for row in batch.to_pylist():
                values = quoting.fields(row["text"].removesuffix("\r"), sep)
                out.add(row["path"], row["line"], values[:-1] if row["unclosed"] else values, OPEN if row["unclosed"] else None)
                if out.full():
                    yield out.take()
        yield out.take()

    return run
