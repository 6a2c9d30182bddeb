"""Structured Streaming over landing folders: each new file is processed once, across restarts.

The source is Spark's ``binaryFile`` stream (new files only, oldest first), so a
stopped job resumes from its checkpoint without rereading landed files.  Sinks:

* trusted rows -> the Parquet file sink, partitioned by year and month; its
  commit log makes every micro-batch land exactly once;
* rejected files -> a quarantine Parquet sink (path and reason);
* running quality counts and aging totals -> a streaming aggregation whose
  state lives in the checkpoint; the full result is rewritten after each
  micro-batch (complete mode), so a replayed batch rewrites the same table;
* workbooks -> one TSV folder per workbook, replaced by dynamic partition
  overwrite, so a replayed batch rewrites the same files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.risk import delinquency_bucket
from riskframe.operators import portfolio as P
from riskframe.operators.cleaning import derived_columns, filter_active, typed_columns
from riskframe.sources import landing as L
from riskframe.sources import workbooks as W
from riskframe.spec import CREDIT, PortfolioSpec


#: Files that one micro-batch takes at most: those that landed together are decoded side by side.
FILES_PER_BATCH = 64


def file_stream(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New files under ``folder`` as (path, modificationTime, length, content), oldest first."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch).load(folder))


def _start(writer, until_caught_up: bool) -> StreamingQuery:
    """Starts a query; ``until_caught_up`` processes what has landed, then stops."""
    return writer.trigger(availableNow=True).start() if until_caught_up else writer.start()


def trusted_rows(files: DataFrame, expected: Sequence[str], spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(path, trusted columns) for every data line of the accepted files."""
    rows = L.landed_rows(files, expected)
    typed = rows.select("path", *typed_columns(spec))
    return typed.select("path", *[F.col(c) for c in spec.raw_columns], *derived_columns(spec))


def start_landing_to_trusted(spark: SparkSession, landing: str, expected: Sequence[str], trusted: str,
                             quarantine: str, checkpoint: str, until_caught_up: bool = True,
                             spec: PortfolioSpec = CREDIT, files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Appends each new accepted file to the trusted table; records rejected files in quarantine."""
    files = file_stream(spark, landing, files_per_batch)
    rows = trusted_rows(files, expected, spec)
    rows_writer = (rows.writeStream.format("parquet").partitionBy(spec.year_col, spec.month_col)
                   .option("path", trusted).option("checkpointLocation", os.path.join(checkpoint, "trusted"))
                   .outputMode("append"))
    rejected = L.header_status(file_stream(spark, landing, files_per_batch), expected).where(~F.col("accepted")).select(
        "path", "reason")
    rejected_writer = (rejected.writeStream.format("parquet").option("path", quarantine)
                       .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).outputMode("append"))
    return [_start(rows_writer, until_caught_up), _start(rejected_writer, until_caught_up)]


def _rewrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_quality_counts(spark: SparkSession, landing: str, expected: Sequence[str], output: str,
                         checkpoint: str, until_caught_up: bool = True,
                         spec: PortfolioSpec = CREDIT, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keeps one row of quality-rule violation counts over all accepted files up to date.

    The row is rewritten after each arrival.  Files that landed together are one
    arrival, up to ``files_per_batch``; with 1, each file updates the row.
    """
    counts = P.quality_checks(trusted_rows(file_stream(spark, landing, files_per_batch), expected, spec), spec)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_rewrite_to(output))
              .option("checkpointLocation", checkpoint))
    return _start(writer, until_caught_up)


def start_aging_totals(spark: SparkSession, landing: str, expected: Sequence[str], output: str,
                       checkpoint: str, until_caught_up: bool = True,
                       spec: PortfolioSpec = CREDIT, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keeps active rows, balance and arrears per delinquency bucket up to date.

    Arrivals are those of ``start_quality_counts``.  The few buckets are columns of
    a single running row, so each arrival updates one piece of state, however many
    shuffle partitions the session has.
    """
    active = filter_active(trusted_rows(file_stream(spark, landing, files_per_batch), expected, spec), spec)
    buckets = [spec.bucket_special, *dict.fromkeys(label for _, label in spec.bucket_edges), spec.bucket_overflow]
    inside = [delinquency_bucket(spec.days_col, spec) == label for label in buckets]
    totals = active.groupBy().agg(*[F.struct(
        F.lit(label).alias(spec.bucket_col), F.count_if(here).alias("registros"),
        F.sum(F.when(here, F.col(spec.balance_col))).alias("saldo_total"),
        F.sum(F.when(here, F.col(spec.arrears_col))).alias("mora_total"),
    ).alias(f"__{i}") for i, (label, here) in enumerate(zip(buckets, inside))])
    rows = totals.select(F.inline(F.array(*totals.columns))).where("registros > 0")
    writer = (rows.writeStream.outputMode("complete").foreachBatch(_rewrite_to(output))
              .option("checkpointLocation", checkpoint))
    return _start(writer, until_caught_up)


def start_workbook_landing(spark: SparkSession, workbooks: str, output: str, checkpoint: str,
                           until_caught_up: bool = True, spec: PortfolioSpec = CREDIT,
                           files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Lands each new workbook's sheet as one TSV (dates normalised) and keeps its rows as Parquet.

    ``output/tsv/workbook=<name>`` holds the TSV; ``output/rows`` the landed rows.
    Both are replaced per workbook, so a replayed micro-batch lands nothing twice.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = W.normalize_dates(W.read_workbooks(batch, spec.raw_columns), spec).withColumn("workbook", W.file_key()).persist()
        try:
            W.write_tsv(decoded.drop("workbook"), os.path.join(output, "tsv"), spec.raw_columns)
            (W.sheet_rows(decoded).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("workbook")
             .parquet(os.path.join(output, "rows")))
        finally:
            decoded.unpersist()

    writer = file_stream(spark, workbooks, files_per_batch).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _start(writer, until_caught_up)
