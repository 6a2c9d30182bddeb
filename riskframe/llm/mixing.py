"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words, few enough for the smallest
source to get its share of a corpus of any size.  Blocks go to sources one by one,
each to the source with the highest quotient of its target and 1, 3, 5, ... for
the blocks it has already.  The same sequence fills training shard after
training shard, so each shard gets whole numbers of blocks and the sums stay in
proportion.  A source's documents lie in seeded order, and its shards take their
blocks from there one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.places import running_start, slice_count
from riskframe.session import ensure_checkpoint_dir

#: Training shards that the blocks fill in turn.
SHARDS = 16
#: Words of a block: so many at most, and so few that the smallest target has this many blocks, or one word.
BLOCK_WORDS, LEAST_BLOCKS = 1000, 10_000
#: A source gives at most so many times its own words.
MOST_REPEATS = 3
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line ends; none for null."""
    squeezed = F.regexp_replace(text, "[^\\x20\\x09-\\x0D]+", "x")
    return F.coalesce(F.length(F.regexp_replace(squeezed, "[\\x20\\x09-\\x0D]+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` per document.  Sources take ``weights``
    in order of their names (by code point, null last), and share all words by
    weight.  None gives over ``most`` times its size; what is above goes to the
    others by weight.  Sources that reach the limit are those with the smallest
    limit for their weight, so sorting by that ratio finds them in one pass.
    The table has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sources = sources.withColumn("limit", F.col("source_size") * most).withColumn("level", level)
    free = F.col("level") * F.col("weight") <= F.col("limit")
    final = F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return sources.select("source", "source_size", F.coalesce(F.least(final * F.col("weight"), F.col("limit")), F.col("limit")).cast("double").alias("target"))


def block_quotas(targets: DataFrame, blocks: int | None = None, shards: int = SHARDS) -> DataFrame:
    """Whole blocks per source and training shard: ``source``, ``shard``, ``blocks``, ``words`` (in those blocks).

    ``blocks`` is their number in all; by default it follows from ``BLOCK_WORDS`` and
    ``LEAST_BLOCKS``.  The work grows with the sources, not with the blocks.

    For a number of blocks N and m sources, each source surely gets its rounded
    share of N - m/2 blocks; only the next few quotients of each compete for the
    rest.  The counts for 1/16, 2/16, ... of all blocks differ by each shard's quota.
    """
    everything = Window.partitionBy()
    all_words = F.sum("target").over(everything)
    fitting = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.min("target").over(everything) / LEAST_BLOCKS)))
    block = fitting if blocks is None else all_words / blocks
    known = targets.where("target > 0").select(
        "source", "target", (F.col("target") / all_words).alias("share"), block.alias("block"), F.round(all_words / block).cast("long").alias("total"), F.count("*").over(everything).alias("m"))
    steps = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    steps = steps.withColumn("until", F.floor((F.col("shard") + 1) * F.col("total") / shards))
    sure = F.greatest(F.lit(0), F.ceil(F.col("share") * (F.col("until") - F.col("m") / 2) - 0.5)).cast("long")
    steps = steps.withColumn("sure", sure).withColumn("most", F.floor(F.col("share") * (F.col("until") + F.col("m") / 2) + 0.5) + 1)
    steps = steps.withColumn("open", F.col("until") - F.sum("sure").over(Window.partitionBy("shard")))
    seats = steps.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("most"))))
    best = Window.partitionBy("shard").orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last())
    won = F.sum(F.when(F.col("place") <= F.col("open"), 1).otherwise(0))
    total = seats.withColumn("place", F.row_number().over(best)).groupBy("source", "shard", "sure", "block").agg(won.alias("won"))
    so_far = F.col("sure") + F.col("won")
    by_shard = Window.partitionBy("source").orderBy("shard")
    quotas = total.select("source", "shard", "block", (so_far - F.coalesce(F.lag(so_far).over(by_shard), F.lit(0))).alias("blocks"))
    return quotas.select("source", "shard", "blocks", F.round(F.col("blocks") * F.col("block")).cast("long").alias("words"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target``, ``taken`` (words the mix takes, repeats counted) and ``shards``.

    The documents of a source lie on a circle in seeded order.  The blocks of its
    first training shard cover the circle from its start, those of the next one
    go on from there, several times round if need be: all documents are taken
    equally often but for the last, part-way round.  ``shards`` lists each
    training shard that takes words of the document, and how many.  The result
    depends on the rows and the seed alone.

    Null and empty texts have no words and none are taken.  A null source is a
    source.  Repeated rows count each.  Columns of the added names are replaced.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "shards")]
    sized = docs.select(*own, word_count(F.col("text")).alias("size"))
    return _take(sized, weights, most, seed)


def _take(sized: DataFrame, weights: tuple[int, ...], most: int, seed: int) -> DataFrame:
    """As ``mix_sources``, for rows that have their ``size`` already."""
    targets = source_targets(sized.select("source", "size"), weights, most)
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("shard"))
    given = block_quotas(targets).withColumn("upto", upto).groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("shard", (F.col("upto") - F.col("words")).alias("after"), "upto"))).alias("__given"))
    quotas = targets.join(given.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")), "left")
    quotas = quotas.select(F.col("source").alias("__s"), "source_size", "target", "__given")
    order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    placed = running_start(sized, "source", order, F.col("size"), slice_count(sized), "__start")
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("__s")), "left")

    def covered(words: Column) -> Column:
        """Words of the document among the first ``words`` on its source's circle."""
        words, circle = F.least(words, F.col("source_size") * most), F.greatest("source_size", F.lit(1))
        part = F.greatest(F.lit(0), F.least(F.col("size"), words % circle - F.col("__start")))
        return F.call_function("div", words, circle) * F.col("size") + part

    by_shard = F.transform("__given", lambda g: F.struct(g["shard"].alias("shard"), (covered(g["upto"]) - covered(g["after"])).cast("long").alias("words")))
    filled, none = F.col("size") > 0, F.expr("cast(array() as array<struct<shard:int,words:bigint>>)")
    return joined.withColumns({
        "taken": F.when(filled, covered(F.element_at("__given", -1)["upto"])).otherwise(0).cast("long"),
        "shards": F.when(filled, F.filter(by_shard, lambda s: s["words"] > 0)).otherwise(none)}).drop("__s", "__given", "__start")


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, the words the mix takes, and the training shards that take them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    ensure_checkpoint_dir(spark)
    return _take(docs.checkpoint(), WEIGHTS, MOST_REPEATS, 0).select("doc_id", "size", "source_size", "target", "taken", "shards")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents, with their own columns: each as often as the mix takes its words, rounded.

    Null and empty texts have no words to take and go.  Repeated rows are
    documents of their own.
    """
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text"))
    copies = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
