"""Feature preparation fitted on training rows: category indexes, slot layout, medians, scales.

These are DataFrame computations so they can be reported and checked; the
MLlib pipeline in ``riskframe.operators.models`` applies the same rules
(``StringIndexer`` frequency order with alphabetical ties, one-hot with an
unknown slot, median fill, scaling by the sample standard deviation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import counted_percentiles
from riskframe.spec import CREDIT, PortfolioSpec

UNKNOWN_LEVEL = "__unknown"


def category_index(train: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(feature, value, frequency, index): index by frequency descending, ties by value.

    One extra row per feature (value NULL, frequency 0, index = seen values)
    stands for any unseen value.
    """
    pairs = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), F.col(c).alias("value"))
        for i, c in enumerate(spec.categorical_predictors)
    ])
    freq = train.select(F.inline(pairs)).groupBy("pos", "feature", "value").agg(
        F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("feature").orderBy(F.desc("frequency"), F.asc("value"))
    seen = freq.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    unseen = freq.groupBy("pos", "feature").agg(F.count(F.lit(1)).cast("int").alias("index")).select(
        "pos", "feature", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("frequency"),
        "index")
    return seen.unionByName(unseen).orderBy("pos", "index").drop("pos")


def slot_layout(index: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(slot, feature, level, slot_name): n + 1 one-hot slots per category, then numeric slots.

    ``index`` is ``category_index`` output; its size is bounded by the distinct
    category values, so the offset window runs on a small table.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in spec.categorical_predictors]), F.col("feature"))
    sizes = index.groupBy("feature").agg(F.count(F.lit(1)).alias("__width")).withColumn("__pos", order)
    before = Window.orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__width").over(before), F.lit(0)))
    cats = index.join(offsets, "feature", "inner").select(
        (F.col("__offset") + F.col("index")).cast("int").alias("slot"), "feature",
        F.coalesce(F.col("value"), F.lit(UNKNOWN_LEVEL)).alias("level"),
    ).withColumn("slot_name", F.concat_ws("_", "feature", "level"))
    total = offsets.agg(F.sum("__width").alias("__n"))
    numeric = total.select(F.inline(F.array(*[
        F.struct((F.col("__n") + i).cast("int").alias("slot"), F.lit(c).alias("feature"),
                 F.lit(None).cast("string").alias("level"), F.lit(c).alias("slot_name"))
        for i, c in enumerate(spec.numeric_predictors)
    ])))
    return cats.unionByName(numeric).orderBy("slot")


def median_fills(train: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(feature, fill_value): exact training median (lower median) of each numeric predictor.

    A quantile sketch first brackets each median far wider than its error.  Of the
    values outside the bracket only the number matters, so just those inside are
    counted one by one.
    """
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in spec.numeric_predictors}
    near = train.agg(*[F.percentile_approx(x, [0.495, 0.505], 10000).alias(c) for c, x in values.items()]).first()
    ends = {c: near[c] for c in values if near[c]}
    if not ends:
        return train.sparkSession.createDataFrame([], "feature string, fill_value double")
    inside = train.select(F.inline(F.filter(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.when(values[c].between(*ends[c]), values[c]).alias("value")) for c in ends]),
        lambda pair: pair["value"].isNotNull()))).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    outside = train.agg(*[F.count_if(beyond).alias(f"{c}{side}") for c, (low, high) in ends.items()
                          for side, beyond in (("-", values[c] < low), ("+", values[c] > high))])
    outside = outside.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(float(f"{side}inf")).alias("value"), F.col(f"{c}{side}").alias("rows"))
        for c in ends for side in "-+"]))).where("rows > 0")
    return counted_percentiles(inside.unionByName(outside), ["feature"], [0.5], ["fill_value"])


def approx_median_fills(train: DataFrame, spec: PortfolioSpec = CREDIT, relative_error: float = 0.001) -> DataFrame:
    """(feature, fill_value) from a bounded-error quantile sketch (rank error <= relative_error * n)."""
    accuracy = max(int(round(1.0 / relative_error)), 1) * 10
    one = train.agg(*[
        F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), 0.5, accuracy)
        .alias(c) for c in spec.numeric_predictors
    ])
    return one.unpivot([], list(spec.numeric_predictors), "feature", "fill_value")


def collect_fills(fills: DataFrame, spec: PortfolioSpec = CREDIT) -> dict[str, float]:
    """The fill values as a dict (one row per numeric predictor); a feature without one is an error."""
    got = {r.feature: r.fill_value for r in fills.collect()}
    empty = sorted(c for c in spec.numeric_predictors if got.get(c) is None)
    if empty:
        raise ValueError(f"no training value to take a median from in: {', '.join(empty)}")
    return got


def checked_fills(fills: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """The fill values, or an error that names the predictors without any value."""
    return fills.sparkSession.createDataFrame(sorted(collect_fills(fills, spec).items()), "feature string, fill_value double")


def filled(col: str, value: float):
    """The numeric column with NULL and NaN replaced by ``value``."""
    x = F.col(col).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(float(value)))


def scale_factors(train: DataFrame, fills: dict[str, float], spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(feature, std): sample standard deviation of each filled numeric predictor."""
    one = train.agg(*[F.stddev_samp(filled(c, fills[c])).alias(c) for c in spec.numeric_predictors])
    return one.unpivot([], list(spec.numeric_predictors), "feature", "std")


def vector_entries(rows: DataFrame, layout: DataFrame, fills: dict[str, float], key: str = "record_key",
                   spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(key, slot, value) for every non-zero slot of each row's assembled feature vector.

    The layout, one row per category level as in the fitted indexers, becomes
    part of the expression, so rows are neither joined nor shuffled.
    """
    slots: dict[str, dict] = {}
    for r in layout.collect():
        slots.setdefault(r.feature, {})[r.level] = r.slot

    def category_slot(c: str):
        unknown = F.lit(slots[c][UNKNOWN_LEVEL])
        seen = [F.lit(x) for level, slot in slots[c].items() if level != UNKNOWN_LEVEL for x in (level, slot)]
        return F.coalesce(F.try_element_at(F.create_map(*seen), F.col(c)), unknown) if seen else unknown

    entries = [(category_slot(c), F.lit(1.0)) for c in spec.categorical_predictors if c in slots]
    entries += [(F.lit(slots[c][None]), filled(c, fills[c])) for c in spec.numeric_predictors]
    pairs = F.array(*[F.struct(slot.cast("int").alias("slot"), value.alias("value")) for slot, value in entries])
    return rows.select(F.col(key), F.inline(pairs)).where(F.col("value") != 0)
