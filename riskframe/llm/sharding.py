"""Placing documents on storage shards with a weighted hash tree.

A document descends from region to rack to shard.  At each level every child
draws a number from the hash of the document's id and the child's name, scaled
by the child's weight, and the smallest draw wins.  A child's draw depends on
nothing else, so a changed weight moves documents only into or out of that
child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.places import running_start, slice_count


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands, and its share relative to the others."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int = 16, racks_per_region: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """Shards of equal weight that fill rack after rack and region after region."""
    return [Shard(i, i // (racks_per_region * shards_per_rack), i // shards_per_rack) for i in range(shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own: no other weight changes, so only it gains documents."""
    return [*tree, Shard(max(s.number for s in tree) + 1, max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1, weight)]


def _choose(key: Column, level: str, children: dict[int, float], seed: int) -> Column:
    """The child with the smallest weighted draw."""
    if len(children) == 1:
        return F.lit(next(iter(children)))
    draws = []
    for child, weight in sorted(children.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{seed}/{level}/{child}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child")))
    return F.least(*draws)["child"]


def shard_of(key: Column, tree: list[Shard], seed: int = 0) -> Column:
    """The shard number of a key: one draw per child on the way down."""
    if not tree or any(s.weight <= 0 for s in tree):
        raise ValueError("a tree needs shards, all of a weight above 0")
    regions: dict[int, dict[int, list[Shard]]] = {}
    for s in tree:
        regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)
    total = lambda shards: sum(s.weight for s in shards)

    def pick(level: str, nodes: dict, weights: dict[int, float], below) -> Column:
        chosen, out = _choose(key, level, weights, seed), F.lit(None).cast("int")
        for name, node in nodes.items():
            out = F.when(chosen == name, below(name, node)).otherwise(out)
        return out if len(nodes) > 1 else below(*next(iter(nodes.items())))

    in_rack = lambda name, shards: _choose(key, "shard", {s.number: s.weight for s in shards}, seed)
    in_region = lambda name, racks: pick("rack", racks, {r: total(s) for r, s in racks.items()}, in_rack)
    return pick("region", regions, {r: sum(map(total, racks.values())) for r, racks in regions.items()}, in_region).cast("int")


def assign_shards(docs: DataFrame, tree: list[Shard], seed: int = 0) -> DataFrame:
    """Adds ``shard`` and ``slot``, the gapless place from 0 inside the shard, to every row.

    Only ``doc_id`` and the tree decide the shard: rows that share an id, and all
    rows without one, stand together.  Texts may be null, empty or of any
    length.  Columns named ``shard`` or ``slot`` are replaced; all rows stay.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col("doc_id"), tree, seed))
    order = [F.col("doc_id"), F.xxhash64("text")] if "text" in docs.columns else [F.col("doc_id")]
    return running_start(placed, "shard", order, F.lit(1), slice_count(docs), "slot")


def shard_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes among 16 shards, and where it would go with one more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    tree = even_tree()
    return assign_shards(sized, tree).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                             shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The documents with their shard and slot among equal shards; null, empty and repeated ones get a slot each."""
    return assign_shards(docs, even_tree(shards))
