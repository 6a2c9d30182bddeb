"""Finding credentials in texts, and telling live-looking ones from copied examples.

Patterns find candidates in each text.  Over the whole corpus, a candidate's
value is then looked up by how many owners and repositories hold it: an example
key from a manual turns up with many owners, a real one with its own.  Where the
owner of a live-looking credential has it elsewhere too, bare and without a word
that names it, that place is a finding as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the value, and the least length of that value."""

    name: str
    pattern: str
    group: int
    least: int


#: Kinds that start at one place are listed in this order.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: A value that so many owners, or so many repositories of fewer owners, hold is a copied example.
MANY_OWNERS = 3
MANY_REPOSITORIES = 20

#: Strings that may be a credential standing bare: whole runs of its characters, with a digit among them.
BARE = Kind("bare", r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+", 0, 6)

_SPANS = "array<struct<start:int,rank:int,end:int,value:bigint>>"


def _bare(value: Column) -> Column:
    """A value without the full stops of a sentence that ends with it."""
    return F.rtrim(value, F.lit("."))


def _value_hash(value: Column) -> Column:
    return F.xxhash64(_bare(value))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Start, end (in code points, end excluded) and value hash of all matches whose value is long enough."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else whole
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), whole.alias("whole"), values.alias("value"))
    none = F.expr(f"cast(array() as {_SPANS})")

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), _value_hash(part["value"]).alias("value"))
        longer = F.when(F.length(part["value"]) >= kind.least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), longer.alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(F.size(whole) > 0, found).otherwise(none)


def find_candidates(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Adds ``spans``: all candidates of a text by start, then kind, with the hash of each value.

    Null and empty texts have none.  Matches of one kind don't overlap; those of
    different kinds may.  All rows and other columns stay; ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", F.array_sort(F.concat(*[_spans(text, kind, i) for i, kind in enumerate(kinds)])))


def value_ownership(candidates: DataFrame, owner: str, repository: str) -> DataFrame:
    """Per value hash: the numbers of distinct owners and repositories that hold it.

    ``candidates`` has ``value`` and the two named columns.  Holders are reduced
    to distinct ones before they are counted, so a value that stands in a third
    of all texts is no burden.  A null owner or repository counts as one.
    """
    holders = candidates.select("value", F.col(owner).alias("owner"), F.col(repository).alias("repository")).distinct()
    by_owner = holders.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", kinds: tuple[Kind, ...] = KINDS,
                 many_owners: int = MANY_OWNERS, many_repositories: int = MANY_REPOSITORIES) -> DataFrame:
    """Per document its candidates, and how many of them look live.

    Returns ``doc_id``, ``spans`` (see ``find_candidates``), ``n_live`` and
    ``n_copied``: candidates whose value fewer than ``many_owners`` owners and
    fewer than ``many_repositories`` repositories hold, and the others.  A real
    credential stands in few places of its owner; an example that one owner has
    copied all over is no more live than one that many owners have.  Bare places
    count for both numbers.

    ``spans`` also has the places, of the rank after the last kind, where the owner of a
    live-looking value has it bare: as a whole string with a digit in it, but for
    full stops at its end.  They count as live.  Repeated rows are returned each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text", "owner", "repository"))
    long_enough = F.filter(F.regexp_extract_all("text", F.lit(BARE.pattern), F.lit(0)), lambda s: F.length(s) >= BARE.least)
    strings = F.array_distinct(F.transform(long_enough, _value_hash))
    found = find_candidates(rows, kinds).withColumn("strings", strings).drop("text").checkpoint()
    place = ["doc_id", "key", "owner", "repository"]
    each = found.select(*place, F.explode("spans").alias("span")).select(*place, "span", F.col("span.value").alias("value"))
    bare = found.select(*place, F.explode("strings").alias("value")).join(each.select("value").distinct(), "value", "left_semi")
    known = value_ownership(each.select("value", "owner", "repository").unionByName(bare.select("value", "owner", "repository")), "owner", "repository")
    judged = known.select("value", ((F.col("owners") >= many_owners) | (F.col("repositories") >= many_repositories)).alias("copied")).checkpoint()

    once = each.distinct().join(judged.where("copied").select("value"), "value")
    copied = once.groupBy(F.col("doc_id").alias("id"), F.col("key").alias("of")).agg(F.count("*").alias("n_copied"))
    live = each.select("value", "owner").distinct().join(judged.where("not copied").select("value"), "value").withColumnRenamed("owner", "holder")
    again = bare.join(live, (bare["value"] == live["value"]) & F.col("owner").eqNullSafe(F.col("holder"))).select("doc_id", "key", bare["value"])
    added = _bare_places(rows, again, each, len(kinds))

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("of"))
    joined = found.join(copied, same, "left").drop("id", "of").join(added, same, "left")
    n_copied = F.coalesce("n_copied", F.lit(0)).cast("long")
    spans = F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "added")))
    return joined.select("doc_id", spans.alias("spans"), n_copied.alias("n_copied")).select("doc_id", "spans", (F.size("spans") - F.col("n_copied")).alias("n_live"), "n_copied")


def _bare_places(rows: DataFrame, wanted: DataFrame, candidates: DataFrame, rank: int) -> DataFrame:
    """Where the ``wanted`` values stand bare in their texts, outside candidates of the same value: ``id``, ``of``, ``added``.

    Only texts that hold such a value are searched again.
    """
    texts = wanted.select(F.col("doc_id").alias("id"), F.col("key").alias("of")).distinct()
    again = rows.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("of"))).dropDuplicates(["id", "of"])
    parts = F.arrays_zip(F.split("text", BARE.pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(BARE.pattern), F.lit(0)).alias("whole"))
    strings = again.select("id", "of", F.posexplode(parts).alias("at", "part")).where("part.whole is not null").select("id", "of", "at", "part.*")
    before = F.sum(F.length("gap") + F.length("whole")).over(Window.partitionBy("id", "of").orderBy("at"))
    start = (before - F.length("whole")).cast("int")
    placed = strings.select("id", "of", start.alias("start"), (start + F.length(_bare(F.col("whole")))).alias("end"), _value_hash(F.col("whole")).alias("value"))
    hits = placed.join(wanted.distinct(), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("key")) & (placed["value"] == wanted["value"]), "left_semi")
    own = candidates.select(F.col("doc_id").alias("__id"), F.col("key").alias("__of"), F.col("value").alias("__value"), F.col("span.start").alias("__start"), F.col("span.end").alias("__end"))
    inside = (F.col("id").eqNullSafe(F.col("__id")) & (F.col("of") == F.col("__of")) & (F.col("value") == F.col("__value"))
              & (F.col("start") < F.col("__end")) & (F.col("end") > F.col("__start")))
    span = F.struct("start", F.lit(rank).alias("rank"), "end", "value")
    return hits.join(own, inside, "left_anti").groupBy("id", "of").agg(F.collect_list(span).alias("added"))


def _of_rank(rank: int) -> Column:
    return F.filter("spans", lambda s: s["rank"] == rank)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: candidates of each kind, their digest, all places with the bare ones, and how many look live or copied."""
    scanned = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*[F.lit(k.name) for k in (*KINDS, BARE)])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    counts = [F.size(_of_rank(i)).cast("long").alias(f"n_{k.name}") for i, k in enumerate((*KINDS, BARE))]
    return scanned.select("doc_id", *counts[:-1], F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "n_live", "n_copied", counts[-1])
