"""Turning model scores into probabilities that match how often the label occurs.

The calibrated probability never falls as the score rises and fits the labels
best in the sense of least squares (isotonic regression).  Neighbouring scores
are pooled wherever the share of positives would fall, first within slices of
the score axis and then over what the slices leave.  As the pools' shares of
positives are different fractions, n rows leave at most about n^(2/3) pools, so
the last step and the mapping stay small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.evaluation import GROUP, LABEL, SCORE
from riskframe.session import ship_package

_POOLS = "low double, high double, n long, positives long"


def pool(rows: Iterable[tuple[float, float, int, int]]) -> list[list]:
    """Pools (lowest score, highest score, rows, positives), given in order, until the share of positives only rises."""
    out: list[list] = []
    for low, high, n, positives in rows:
        out.append([low, high, n, positives])
        while len(out) > 1 and out[-2][3] * out[-1][2] >= out[-1][3] * out[-2][2]:
            _, high, n, positives = out.pop()
            out[-1][1:] = [high, out[-1][2] + n, out[-1][3] + positives]
    return out


def calibration_map(scores: DataFrame, group: Sequence[str] = GROUP, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Per group the pools of scores (``low`` to ``high``) and their calibrated ``probability``."""
    group = list(group)
    ship_package(scores.sparkSession)
    keys = [f"g{i}" for i in range(len(group))]
    per_score = scores.select(*[F.col(c).cast("string").alias(k) for k, c in zip(keys, group)], F.col(score).alias("low"), F.col(label).cast("long").alias("y"))
    per_score = per_score.groupBy(*keys, "low").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("positives"))
    per_score = per_score.select(*keys, "low", F.col("low").alias("high"), "n", "positives")
    ordered = per_score.repartitionByRange(*keys, "low").sortWithinPartitions(*keys, "low")
    schema = ", ".join([*(f"{k} string" for k in keys), _POOLS])

    def pool_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools: dict[tuple, list] = {}
        for batch in batches:
            rows: dict[tuple, list] = {}
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.setdefault(row[:-4], []).append(row[-4:])
            for key, own in rows.items():
                pools[key] = pool([*pools.get(key, []), *own])
        flat = [[*key, *p] for key, own in pools.items() for p in own]
        if flat:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*flat)], [*keys, "low", "high", "n", "positives"])

    def pool_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("low")
        pools = pool(zip(*(table[c].to_pylist() for c in ("low", "high", "n", "positives"))))
        same = [pa.array([table[k][0].as_py()] * len(pools), pa.string()) for k in keys]
        return pa.table([*same, *(pa.array(c) for c in zip(*pools))], names=[*keys, "low", "high", "n", "positives"])

    pools = ordered.mapInArrow(pool_slice, schema).groupBy(*keys).applyInArrow(pool_group, schema)
    types = {c: scores.schema[c].dataType for c in group}
    return pools.select(*[F.col(k).cast(types[c]).alias(c) for k, c in zip(keys, group)], "low", "high", (F.col("positives") / F.col("n")).alias("probability"))


def calibrate(scores: DataFrame, mapping: DataFrame, group: Sequence[str] = GROUP, score: str = SCORE) -> DataFrame:
    """Adds ``calibrated_probability`` from a stored mapping, also to new scores.

    A score between two pools takes the lower one's probability, one below all
    pools the lowest.  Groups without a mapping get NULL.
    """
    ship_package(scores.sparkSession)
    pools: dict[tuple, list] = {}
    for r in mapping.orderBy("low").collect():
        pools.setdefault(tuple(str(r[c]) for c in group), []).append((r.low, r.probability))
    known = {key: np.array(own) for key, own in pools.items()}
    rows = scores.drop("calibrated_probability")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.full(batch.num_rows, np.nan)
            values = batch.column(score).to_numpy(zero_copy_only=False)
            names = np.array(["\0".join(map(str, key)) for key in zip(*(batch.column(c).to_pylist() for c in group))])
            for key, own in known.items():
                mine = names == "\0".join(key)
                out[mine] = own[np.maximum(np.searchsorted(own[:, 0], values[mine], side="right") - 1, 0), 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, from_pandas=True)], [*batch.schema.names, "calibrated_probability"])

    return rows.mapInArrow(add, rows.withColumn("calibrated_probability", F.lit(None).cast("double")).schema)
