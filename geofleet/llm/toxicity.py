"""Toxic texts by a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

A feature is a hashed character n-gram that occurs in a text. Its value is the log
ratio of the shares of toxic and of other texts that have it. N-grams about as
common in both are left out; on the rest a logistic regression is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.language_model import held_out
from geofleet.llm.texts import text_function
from geofleet.sources.tables import read_table

SIZES = (4, 5, 6)
BITS = 22
# Labelled texts the classifier is fitted on.
MAX_LABELLED = 12_000
# N-grams count if this many labelled texts have them and their log ratio is at least this far from 0.
LEAST_TEXTS = 8
LEAST_RATIO = 1.5
TOXIC_FROM = 0.7
STEPS = 400
PENALTY = 1e-3


def features(text: str) -> np.ndarray:
    """Hashed n-grams of a lower-cased text, with a space at both ends; repeated ones repeat."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, key = [], np.zeros(len(codes), np.uint64)
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size:
            break
        # An n-gram's hash continues that of the one a character shorter.
        key = (key[: len(codes) - size + 1] + codes[size - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
        if size in SIZES:
            found.append(key >> np.uint64(64 - BITS))
    return np.concatenate(found).view(np.int64) if found else np.array([], np.int64)


@dataclass
class ToxicityModel:
    """Weights by feature (times its ratio), sorted by feature, and the intercept."""

    known: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _place(self) -> np.ndarray:
        """For every possible feature its position in ``known``, or -1."""
        place = np.full(1 << BITS, -1, np.int32)
        place[self.known] = np.arange(len(self.known))
        return place

    def places(self, text: str) -> np.ndarray:
        """Positions in ``known`` of the features that the text has, each once."""
        found = self._place[features(text)]
        return np.unique(found[found >= 0])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[self.places(text)].sum(), -30, 30))))


def fit(rows: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on texts given by their features' positions; weights come multiplied by the ratios.

    Toxic texts, which are few, weigh as much together as all others.
    """
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([np.array([], np.int64), *rows])
    values = ratios[feature]
    weights, intercept = np.zeros(len(ratios)), 0.0
    share = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    speed, speed_0, scale, scale_0 = np.zeros(len(ratios)), 0.0, np.zeros(len(ratios)), 0.0
    for step in range(1, STEPS + 1):
        z = intercept + np.bincount(text, weights[feature] * values, len(rows))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) * share
        slope = np.bincount(feature, error[text] * values, len(ratios)) + PENALTY * weights
        # Adam steps: momentum, divided by the recent size of the slope.
        speed, speed_0 = 0.9 * speed + 0.1 * slope, 0.9 * speed_0 + 0.1 * error.sum()
        scale, scale_0 = 0.999 * scale + 0.001 * slope**2, 0.999 * scale_0 + 0.001 * error.sum() ** 2
        rate = 0.05 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights = weights - rate * speed / (np.sqrt(scale) + 1e-8)
        intercept -= rate * speed_0 / (np.sqrt(scale_0) + 1e-8)
    return weights * ratios, float(intercept)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to MAX_LABELLED of the texts in ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    Without both kinds of texts, no text scores above another.
    """
    spark = docs.sparkSession
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).collect()
    sample = spark.createDataFrame([(r.doc_id, int(r.toxic)) for r in chosen], "doc_id long, toxic int")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    toxic_texts = sum(int(r.toxic) for r in chosen)
    other_texts = len(chosen) - toxic_texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic, np.unique(features(text or ""))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch({"feature": pa.array(seen), "other": pa.array(counts[0, seen]), "toxic": pa.array(counts[1, seen])})

    counted = texts.mapInArrow(count, "feature long, other int, toxic int")
    counted = counted.groupBy("feature").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (toxic_texts + 2)) - F.log((F.col("other") + 1) / (other_texts + 2))
    telling = counted.withColumn("ratio", ratio).where(F.col("toxic") + F.col("other") >= LEAST_TEXTS)
    table = telling.where(F.abs("ratio") >= LEAST_RATIO).select("feature", "ratio").orderBy("feature").toArrow()
    model = ToxicityModel(table["feature"].to_numpy(), np.zeros(len(table)), 0.0)
    places = text_function(lambda batch: pa.array([model.places(t) for t in batch], pa.list_(pa.int64())), "array<long>")
    rows = texts.select("toxic", places(F.col("text")).alias("places")).collect()
    weights, intercept = fit([np.array(r.places, np.int64) for r in rows], np.array([r.toxic for r in rows], float), table["ratio"].to_numpy())
    return ToxicityModel(model.known, weights, intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1, higher for likelier toxic texts; null is an empty text."""
    return text_function(lambda texts: pa.array([model.score(t) for t in texts], pa.float64()), "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the two thirds of documents not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    unseen = held_out(F.col("doc_id"), 3, 1)
    model = train_toxicity_model(docs, labels.where(~unseen))
    scored = docs.select("doc_id", unseen.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
