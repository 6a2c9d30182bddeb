"""Ingestion jobs: landed tab-separated files and spreadsheet workbooks, read on executors.

Every input is decoded once and stored with its problems; reports and later
stages read what is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.portfolio import expected_columns
from riskframe.sources import landing as L
from riskframe.sources import workbooks as W
from riskframe.sources.delimited import read_delimited
from riskframe.sources.tables import fresh_workspace, read_table, write_report
from riskframe.spec import CREDIT


def store_lines(parsed: DataFrame, output: str) -> DataFrame:
    """Stores parsed lines and, from them, ``problems`` (path, line, problem); returns the stored lines."""
    parsed.write.mode("overwrite").parquet(os.path.join(output, "lines"))
    lines = parsed.sparkSession.read.parquet(os.path.join(output, "lines"))
    lines.where("problem is not null").select("path", "line", "problem").write.mode("overwrite").parquet(os.path.join(output, "problems"))
    return lines


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The stored lines without the rows that stand for rejected files."""
    return lines.where(F.coalesce(F.col("problem") != L.HEADER, F.lit(True)))


def ingest_landed(spark: SparkSession, files: DataFrame, expected: list[str], output: str) -> DataFrame:
    """Validates every file's header, quarantines rejected files and returns the stored lines of the others.

    Writes ``quarantine`` (path, reason of each rejected file), ``file_counts``
    (accepted and rejected counts), ``lines`` and ``problems`` under ``output``.
    """
    status = L.header_status(files, expected).persist()
    try:
        status.where(~F.col("accepted")).select("path", "reason").write.mode("overwrite").parquet(
            os.path.join(output, "quarantine"))
        write_report(L.file_counts(status), os.path.join(output, "file_counts"))
    finally:
        status.unpersist()
    return accepted_lines(store_lines(L.parse_files(files, expected), output))


def ingest_delimited(spark: SparkSession, path: str | list[str], output: str, expected: tuple[str, ...] = CREDIT.raw_columns) -> DataFrame:
    """As ``ingest_landed``, for delimited files in storage, however large; the problems stand for the quarantine."""
    store_lines(read_delimited(spark, path, expected), output)
    lines = spark.read.parquet(os.path.join(output, "lines"))
    files = spark.read.format("binaryFile").load(path).agg(F.count(F.lit(1)).alias("files"))
    rejected = lines.agg(F.count_if(F.col("problem") == L.HEADER).alias("rejected_files"))
    write_report(files.join(F.broadcast(rejected)).select((F.col("files") - F.col("rejected_files")).alias("accepted_files"), "rejected_files"),
                 os.path.join(output, "file_counts"))
    return accepted_lines(lines)


def stored_file_counts(spark: SparkSession, output: str) -> dict[str, int]:
    """The accepted and rejected files of an ingestion that is complete."""
    return spark.read.schema("accepted_files bigint, rejected_files bigint").option("header", True).csv(os.path.join(output, "file_counts")).first().asDict()


def raw_tsv_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    output = output or fresh_workspace(spark, "landing")
    expected = expected_columns(spark, data_dir)
    return ingest_landed(spark, read_table(spark, data_dir, "landing_files"), expected, output).select("path", *expected)


def workbook_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "workbook_files")
    return W.inspect_workbooks(files, expected_columns(spark, data_dir))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.workbook_rows(read_table(spark, data_dir, "workbook_files"))


def store_workbooks(files: DataFrame, output: str) -> DataFrame:
    """Decodes every workbook once and stores its rows (dates normalised) and problems under ``output/decoded``."""
    path = os.path.join(output, "decoded")
    W.normalize_dates(W.read_workbooks(files)).write.mode("overwrite").parquet(path)
    return files.sparkSession.read.parquet(path)


def export_workbooks(decoded: DataFrame, output: str) -> DataFrame:
    """Lands decoded workbooks as one TSV each, with the number of rows landed from each; returns the rows."""
    W.write_tsv(decoded, os.path.join(output, "tsv"))
    ends = decoded.where(F.col("kind") == W.END)
    write_report(ends.select("path", F.col("row_number").alias("rows_landed")), os.path.join(output, "rows_landed"))
    return W.sheet_rows(decoded)


def workbook_export_to_tsv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    output = output or fresh_workspace(spark, "workbook_export")
    return export_workbooks(store_workbooks(read_table(spark, data_dir, "workbook_files"), output), output)


def landing_problem_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every faulty landed file, line and workbook, written as ``problem_report`` beside the quarantined files."""
    output = output or fresh_workspace(spark, "landing")
    ingest_landed(spark, read_table(spark, data_dir, "landing_files"), expected_columns(spark, data_dir), output)
    decoded = store_workbooks(read_table(spark, data_dir, "workbook_files"), output)
    broken = decoded.where(F.col("kind").isin(W.UNREADABLE, W.BROKEN)).select("path", F.col("row_number").alias("line"), F.col("kind").alias("problem"))
    report = os.path.join(output, "problem_report")
    spark.read.parquet(os.path.join(output, "problems")).unionByName(broken).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)
