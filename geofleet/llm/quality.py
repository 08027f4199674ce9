"""Text quality by perplexity under a model of trusted text.

An interpolated modified Kneser-Ney model of character four-grams is counted over all
documents labelled as good. Its size follows the different four-grams of their languages,
not the number of documents. For the thresholds, each half of these documents is rated by
a model of the other half, since a model finds the texts it has counted too likely. Its
counts are kept in one shard per n-gram length, sorted by key, and go to the texts. To
score a batch, the distinct n-grams of its texts are looked up in each shard, and their
log-probabilities added up per document. Documents less
likely than nearly all trusted text of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.language_model import count_keys, discounts
from geofleet.llm.storage import stored
from geofleet.llm.texts import text_function
from geofleet.sources.tables import read_table

ORDER = 4
SURROGATES = np.uint64(0xD800)
# Share of trusted text of a language that its threshold accepts, and the slack above it in nats per character.
QUANTILE = 0.99
SLACK = 0.05
# Every text counts as this many typical characters more, so that few odd ones don't reject a short text.
TYPICAL_CHARACTERS = 60
# A language with fewer trusted documents takes the highest threshold of all, so that few examples reject nothing.
LEAST_TRUSTED = 50


def four_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One key per character: its code (16 bits) below those of the three before it; and each text's length."""
    sizes = np.array([len(t) for t in texts], np.int64)
    padded = ("\0" * (ORDER - 1) + ("\0" * (ORDER - 1)).join(texts)).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(padded, np.uint32).astype(np.uint64)
    # Characters beyond 16 bits, such as emoji, share codes that no other character has.
    if (wide := codes > 0xFFFF).any():
        codes[wide] = SURROGATES + codes[wide] % np.uint64(2048)
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    inside = np.ones(len(codes), bool)
    starts = np.cumsum(sizes + ORDER - 1) - sizes - (ORDER - 1)
    for pad in range(ORDER - 1):
        inside[starts + pad] = False
    return keys[inside], sizes


@dataclass
class Shard:
    """The n-grams of one length: own share of probability by key, and back-off mass by context."""

    keys: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    back_off: np.ndarray


def _join(keys: np.ndarray, known: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
    if not len(known):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], missing)


class CharacterModel:
    """Kneser-Ney probabilities from four-gram counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.shards: list[Shard] = []
        for size in range(ORDER, 0, -1):
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            cut = discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
            contexts, place = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(place, counts, len(contexts))
            self.shards.append(Shard(keys, (counts - cut) / total[place], contexts, np.bincount(place, cut, len(contexts)) / total))
            # A shorter n-gram counts once for each character seen before it.
            mask = np.uint64((1 << 16 * (size - 1)) - 1)
            self.letters = len(keys)
            keys, counts = np.unique(keys & mask, return_counts=True)

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        probability = np.full(len(keys), 1 / (self.letters + 1))
        for size, shard in zip(range(1, ORDER + 1), reversed(self.shards)):
            grams = keys & np.uint64((1 << 16 * size) - 1)
            probability = _join(grams, shard.keys, shard.own, 0.0) + probability * _join(
                grams >> np.uint64(16), shard.contexts, shard.back_off, 1.0
            )
        return np.log(probability)

    def surprise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Negative log-probability and number of characters of each text."""
        keys, sizes = four_grams(texts)
        distinct, place = np.unique(keys, return_inverse=True)
        running = np.concatenate([[0.0], np.cumsum(-self.log_probability(distinct)[place])])
        ends = np.cumsum(sizes)
        return running[ends] - running[ends - sizes], sizes


@dataclass
class QualityModel:
    characters: CharacterModel
    typical: float  # nats per character of trusted text
    thresholds: dict[str, float]
    threshold: float  # for languages without their own


def second_half(doc_id: Column) -> Column:
    """Whether a document belongs to the second half, by nothing but its id."""
    return F.xxhash64(doc_id) % 2 != 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model and the thresholds on all documents (doc_id, text, lang) that ``labels`` (doc_id, quality) calls good.

    Without any such document every text is accepted.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            second = batch.column(1).to_numpy(zero_copy_only=False)
            for half in (False, True):
                texts = batch.column(0).filter(pa.array(second == half)).to_pylist()
                keys, counts = count_keys(four_grams([t or "" for t in texts])[0])
                yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "half": pa.array(np.full(len(keys), half)), "count": pa.array(counts)})

    # Trusted ids grow with the documents, so they are never broadcast.
    trusted = docs.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left_semi")
    grams = trusted.select("text", second_half(F.col("doc_id"))).mapInArrow(count, "key long, half boolean, count long")
    in_half = lambda half: F.sum(F.when(F.col("half") == half, F.col("count")).otherwise(0))
    table = grams.groupBy("key").agg(in_half(False).alias("first"), in_half(True).alias("second")).toArrow()
    keys, first, second = table["key"].to_numpy().view(np.uint64), table["first"].to_numpy(), table["second"].to_numpy()
    characters = CharacterModel(keys, first + second)
    texts = docs.select("doc_id", "text", "lang").where("length(text) > 0")
    halves = [
        texts.where(second_half(F.col("doc_id")) == half).select("doc_id", "lang", _surprise(F.col("text"), CharacterModel(keys[other > 0], other[other > 0])).alias("s"))
        for half, other in ((False, second), (True, first))
    ]
    # All texts are rated where they are and only their scores meet the labels. An inner join, since Spark would move a semi join below the rating.
    rated = stored(halves[0].union(halves[1]).join(good, "doc_id").select("lang", "s.*"))
    total = rated.agg(F.sum("nats").alias("nats"), F.sum("characters").alias("characters")).first()
    if not total.characters:
        return QualityModel(characters, 0.0, {}, float("inf"))
    typical = total.nats / total.characters
    # Rounded, the values of a language are few, however many documents it has.
    mean = F.round((F.col("nats") + TYPICAL_CHARACTERS * typical) / (F.col("characters") + TYPICAL_CHARACTERS), 4)
    limit = (F.percentile(mean, F.lit(QUANTILE)) + SLACK).alias("limit")
    by_language = rated.where("lang <> ''").groupBy("lang").agg(limit, F.count("*").alias("n")).where(F.col("n") >= LEAST_TRUSTED)
    limits = {r.lang: r.limit for r in by_language.collect()}
    return QualityModel(characters, typical, limits, max([rated.agg(limit).first().limit, *limits.values()]))


def _surprise(text: Column, characters: CharacterModel) -> Column:
    def rate(texts: list[str]) -> pa.Array:
        nats, sizes = characters.surprise(texts)
        return pa.StructArray.from_arrays([pa.array(nats), pa.array(sizes)], names=["nats", "characters"])

    return text_function(rate, "struct<nats: double, characters: long>")(text)


def rate_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` in a struct ``doc``, with ``perplexity`` per character, its ``threshold`` and ``accepted``.

    Null and empty texts give no evidence and are accepted at the typical perplexity.
    """
    surprise = _surprise(F.col("text"), model.characters)
    rated = docs.select(F.struct("*").alias("doc"), surprise.alias("s"))
    mean = (F.col("s.nats") + TYPICAL_CHARACTERS * model.typical) / (F.col("s.characters") + TYPICAL_CHARACTERS)
    limit = F.lit(model.threshold)
    for language, value in model.thresholds.items():
        limit = F.when(F.col("doc.lang") == language, value).otherwise(limit)
    return rated.select("doc", F.exp(mean).alias("perplexity"), F.exp(limit).alias("threshold")).withColumn(
        "accepted", F.col("perplexity") <= F.col("threshold")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document against trusted text, its language's threshold, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return rate_documents(docs, model).select("doc.doc_id", "doc.lang", "perplexity", "threshold", "accepted")
