"""Telling the language of texts: first the family, then the language within it.

Languages of one family share most letter groups, so a single classifier over
all languages spends its weights on what separates families.  Here linear
support vector machines, one for each pair, first vote on the family and then,
with weights of their own, on the languages of that family alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import tokens
from riskframe.session import ensure_checkpoint_dir, ship_package

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
#: Texts per language, about, that the classifiers are fitted on: the only sample taken.
TRAINING_TEXTS = 1000
#: Classifiers fitted at once, and sampled texts that one task of a fit holds, about.
FITS_AT_ONCE, TASK_TEXTS = 8, 4000
#: Slots that groups of one to three bytes are hashed to: a power of two.
FEATURES = 2048
GROUPS = (1, 2, 3)
UNKNOWN = "und"

#: Letters in lower case; everything else outside non-ASCII characters is a space.
_LETTERS = np.where(tokens.NOT_ALPHANUMERIC[tokens.LOWER] | np.isin(np.arange(256), np.arange(0x30, 0x3A)), 0x20, tokens.LOWER).astype(np.uint8)


@dataclass
class Pair:
    """A linear classifier between two names: positive scores mean ``second``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


@dataclass
class LanguageModel:
    """Classifiers between families, and within each family between its languages."""

    families: dict[str, list[str]]
    between: list[Pair]
    within: dict[str, list[Pair]]


def _slots(data: np.ndarray) -> list[np.ndarray]:
    """For each group length, the feature slot of the group that begins at each byte."""
    letters = np.r_[_LETTERS[data], np.full(max(GROUPS), 0x20, np.uint8)].astype(np.uint32)
    code, out = np.zeros(len(data), np.uint32), []
    for n in GROUPS:
        code = code | (letters[n - 1:n - 1 + len(data)] << np.uint32(8 * (n - 1)))
        out.append(((code + np.uint32(n << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - (FEATURES.bit_length() - 1)))
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of the feature slots in each text, times 100."""
    for batch in tokens.slices(batches):
        data, offsets = tokens.text_bytes(batch.column("text"))
        rows = np.zeros((batch.num_rows, FEATURES))
        for i in range(batch.num_rows):
            for slots in _slots(data[offsets[i]:offsets[i + 1]]):
                rows[i] += np.bincount(slots, minlength=FEATURES)
        rows *= 100 / np.maximum(rows.sum(axis=1, keepdims=True), 1)
        values = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * FEATURES), pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), values], ["lang", "features"])


def fit_languages(labelled: DataFrame, training_texts: int = TRAINING_TEXTS, seed: int = 0) -> LanguageModel:
    """Fits the classifiers on ``text`` and ``lang`` of the given documents.

    Of each language about ``training_texts`` texts are used, chosen by a hash of
    the text; that bound holds at any corpus size.  Rows without a language or
    without letters are left out.  Without any rows, all texts are ``und``.
    """
    ship_package(labelled.sparkSession)
    ensure_checkpoint_dir(labelled.sparkSession)
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(next((f for f, known in FAMILIES.items() if lang in known), lang), []).append(lang)
    if len(counts) < 2:
        return LanguageModel(families, [], {f: [] for f in families})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, training_texts / n))])
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
    sample = usable.where(drawn).mapInArrow(_features, "lang string, features array<double>")
    sample = sample.select("lang", array_to_vector("features").alias("features")).checkpoint()
    contests = [families, *({lang: [lang] for lang in known} for known in families.values())]
    between, *within = _fit_contests(sample, contests)
    return LanguageModel(families, between, dict(zip(families, within)))


def _fit_contests(sample: DataFrame, contests: list[dict[str, list[str]]]) -> list[list[Pair]]:
    """The classifiers of each contest: one for each two of its names, which stand for one or more languages.

    A fit is a long row of short jobs over a small sample, so several run at the
    same time, each in as few tasks as can hold its texts.  Names without texts
    in the sample have no classifiers.
    """
    texts = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    drawn = [{name: sum(texts.get(lang, 0) for lang in known) for name, known in names.items()} for names in contests]
    pairs = [(i, first, second) for i, sizes in enumerate(drawn) for first, second in combinations([n for n in sizes if sizes[n]], 2)]

    def fit(pair: tuple[int, str, str]) -> Pair:
        i, first, second = pair
        rows = sample.where(F.col("lang").isin(*contests[i][first], *contests[i][second])).select(
            F.col("lang").isin(contests[i][second]).cast("double").alias("label"), "features")
        tasks = -(-(drawn[i][first] + drawn[i][second]) // TASK_TEXTS)
        model = LinearSVC(maxIter=30, regParam=1e-3, aggregationDepth=2).fit(rows.coalesce(tasks))
        return Pair(first, second, model.coefficients.toArray(), model.intercept)

    with ThreadPool(FITS_AT_ONCE) as pool:
        fitted = pool.map(inheritable_thread_target(sample.sparkSession)(fit), pairs)
    return [[p for (at, _, _), p in zip(pairs, fitted) if at == i] for i in range(len(contests))]


def has_letters(text: Column) -> Column:
    """True where a text has at least one letter of any script."""
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def _vote(names: list[str], pairs: list[Pair], scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the name with most won pairs (then the largest margins), and its smallest margin."""
    won = np.zeros((len(scores), len(names)))
    least = np.full((len(scores), len(names)), np.inf)
    for p, score in zip(pairs, scores.T):
        for name, own in ((p.first, -score), (p.second, score)):
            i = names.index(name)
            won[:, i] += (own > 0) + np.tanh(own) / (4 * len(names))
            least[:, i] = np.minimum(least[:, i], own)
    best = won.argmax(axis=1)
    return best, least[np.arange(len(scores)), best]


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1, the certainty of the closest decision) from the whole ``text`` alone.

    Null texts and texts without letters are ``und`` with a score of 0.  All rows
    and other columns stay; columns of the two names are replaced.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*own).alias("row"), F.col("text"), has_letters(F.col("text")).alias("letters"))
    rows = rows.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0).cast("double")})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        pairs = [*m.between, *(p for own_pairs in m.within.values() for p in own_pairs)]
        tables = np.array([p.weights for p in pairs], np.float32).reshape(len(pairs), FEATURES)
        for batch in tokens.slices(batches):
            data, offsets = tokens.text_bytes(batch.column("text"))
            slots = _slots(data)
            scores = np.empty((batch.num_rows, len(pairs)))
            length = np.maximum(np.diff(offsets) * len(GROUPS), 1)
            for i, table in enumerate(tables):
                sums = np.zeros(len(data) + 1)
                np.cumsum(sum(table[s] for s in slots), out=sums[1:], dtype=np.float64)
                scores[:, i] = (sums[offsets[1:]] - sums[offsets[:-1]]) * 100 / length + pairs[i].intercept
            names = list(m.families)
            family, margin = _vote(names, m.between, scores[:, :len(m.between)]) if names else (np.zeros(0, int), np.zeros(0))
            lang, at = np.full(batch.num_rows, UNKNOWN, object), len(m.between)
            for i, name in enumerate(names):
                inside, known = family == i, m.families[name]
                best, closest = _vote(known, m.within[name], scores[inside, at:at + len(m.within[name])])
                lang[inside], margin[inside] = np.array(known, object)[best], np.minimum(margin[inside], closest)
                at += len(m.within[name])
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            lang[~letters] = UNKNOWN
            score = np.where(letters, 1 / (1 + np.exp(-2 * np.clip(margin, -20, 20))), 0.0) if names else np.zeros(batch.num_rows)
            columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names)} | {"lang_pred": pa.array(lang, pa.string()), "score": pa.array(score)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(run, rows.schema).select("row.*", "lang_pred", "score")


def is_held_out() -> Column:
    """True for the third of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, by classifiers fitted on those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~is_held_out()))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents, with their own columns, whose language can be told.

    Null and empty texts and those without letters go.  Repeated rows stay as
    often as they come.  Without any labelled language all go.
    """
    model = fit_languages(docs.where(~is_held_out()))
    rows = docs.select(F.struct(*docs.columns).alias("own"), "text")
    return predict_languages(rows, model).where(F.col("lang_pred") != UNKNOWN).select("own.*")
