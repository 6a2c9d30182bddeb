"""Reading snapshot tables and writing trusted data, reports and scores."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.session import ensure_checkpoint_dir
from riskframe.spec import CREDIT, PortfolioSpec


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_schema(spec: PortfolioSpec = CREDIT) -> T.StructType:
    """The fixed raw schema: every column a nullable string, bound by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in spec.raw_columns])


def trusted_schema(spec: PortfolioSpec = CREDIT) -> T.StructType:
    fields = []
    for c in spec.raw_columns:
        if c in spec.integer_columns:
            t = T.IntegerType()
        elif c in spec.amount_columns:
            t = T.DoubleType()
        elif c in spec.date_columns:
            t = T.DateType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t, True))
    derived = [
        (spec.cutoff_col, T.DateType()), (spec.closed_col, T.BooleanType()),
        (spec.age_col, T.LongType()), (spec.tenure_col, T.LongType()), (spec.term_col, T.LongType()),
        (spec.utilization_col, T.DoubleType()), (spec.installment_ratio_col, T.DoubleType()),
    ]
    fields += [T.StructField(n, t, True) for n, t in derived]
    return T.StructType(fields)


def read_snapshot(spark: SparkSession, data_dir: str, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """The raw snapshot table, projected to the expected raw columns in order."""
    return read_table(spark, data_dir, "portfolio_snapshot").select(*spec.raw_columns)


def write_trusted(df: DataFrame, path: str, spec: PortfolioSpec = CREDIT) -> None:
    """Replaces the whole trusted table, partitioned by year and month."""
    df.write.mode("overwrite").partitionBy(spec.year_col, spec.month_col).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark can read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all complete versions under ``root``."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(conf)
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and files.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS")))


def read_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of a table that is rewritten as a whole, if there is one."""
    found = _versions(spark, root)
    return spark.read.parquet(f"{root}/v={found[-1]}") if found else None


def write_version(df: DataFrame, root: str) -> None:
    """Writes the next version; readers see it once it is complete, and a stopped write leaves the old one current.

    Older versions stay until whoever runs the table removes them.
    """
    found = _versions(df.sparkSession, root)
    df.write.mode("overwrite").parquet(f"{root}/v={found[-1] + 1 if found else 1}")


def write_report(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with one CSV file with a header. For small aggregates only."""
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_scores(df: DataFrame, root: str, run_id: str, model: str) -> str:
    path = os.path.join(root, run_id, model)
    df.write.mode("overwrite").parquet(path)
    return path


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the cluster's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base, "riskframe", *parts)


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under ``workspace``, one per call."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])
