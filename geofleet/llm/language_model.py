"""Interpolated modified Kneser-Ney bigram model: counted in Spark, scored from memory-mapped arrays.

Words are numbered by their place in sorted arrays of 64-bit hashes, and a bigram
is the pair of its words' numbers. Tasks count in arrays and send each shard its
sorted distinct entries with their counts, so a shuffle never carries one row per
word. Bigrams are sharded by their first word; the followers of very frequent
words, which could fill a task, are spread over all shards by both words.

Files of the model folder, per shard: word hashes, counts, numbers of different
words before (``before``) and back-off mass (``followers``: how many words follow
once, twice, more often); bigram keys and counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.arrays import map_array, save_array
from geofleet.llm.texts import text_function
from geofleet.session import run_dir
from geofleet.sources.tables import read_table

# Bytes of text per shard of bigrams and of words.
BIGRAM_SHARD = 24_000_000
WORD_SHARD = 96_000_000
# A word with more than this share of all tokens has its followers spread.
MOST_WORDS = 1 << 31
FREQUENT = 0.001
# Tokens counted in memory before a task sends them on.
FLUSH = 2_000_000
END = xxhash.xxh3_64_intdigest(b"")
PACKET = "shard int, kind int, keys binary, counts binary"


def hash_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (A-Z lower-cased words between ASCII white space, then an end), and where each text ends."""
    digest, hashes, ends = xxhash.xxh3_64_intdigest, [], []
    for text in texts:
        hashes.extend(map(digest, text.encode("utf-8").lower().split()))
        hashes.append(END)
        ends.append(len(hashes))
    return np.array(hashes, np.uint64).view(np.int64), np.array(ends, np.int64)


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the sum of each one's counts (1 each if not given)."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def packets(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray, kind: int = 0) -> Iterator[dict]:
    """The entries of each shard as one row; keys ascending, stored as steps, which compress well."""
    order = np.argsort(shards, kind="stable")
    shards, keys, counts = shards[order], keys[order], counts[order]
    for shard in np.unique(shards).tolist():
        a, b = np.searchsorted(shards, [shard, shard + 1])
        steps = np.diff(keys[a:b], prepend=0)
        small = counts[a:b].astype(np.min_scalar_type(int(counts[a:b].max())))
        yield {"shard": shard, "kind": kind, "keys": steps.tobytes(), "counts": bytes([small.itemsize]) + small.tobytes()}


def unpack(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(np.frombuffer(r["keys"], np.int64)) for r in rows]
    counts = [np.frombuffer(r["counts"][1:], f"u{r['counts'][0]}").astype(np.int64) for r in rows]
    return np.concatenate([np.array([], np.int64), *keys]), np.concatenate([np.array([], np.int64), *counts])


def to_batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("shard", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    return pa.RecordBatch.from_pylist(rows, schema)


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and over 2, from how many entries have count 1 to 4."""
    found = [0.0]
    for k, (here, above) in enumerate([(ones, twos), (twos, threes), (threes, fours)], 1):
        mean = ones / (ones + 2 * twos) if ones else 0.0
        found.append(min(max(k - (k + 1) * mean * above / here, 0.1), k) if here else 0.5 * k)
    return np.array(found)


@dataclass(frozen=True)
class BigramModel:
    """The trained model: its folder and the few numbers that are not in arrays."""

    folder: str
    word_sizes: tuple[int, ...]  # words per shard
    bigram_shards: int
    tokens: int
    bigram_counts: tuple[int, ...] = ()  # bigrams seen 1, 2, 3 and 4 times
    before_counts: tuple[int, ...] = ()  # words with 1, 2, 3, 4 different words before them, and over 2
    bigrams: int = 0

    @property
    def words(self) -> int:
        return sum(self.word_sizes)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.word_sizes)])

    def _word_array(self, name: str, dtype: str) -> np.ndarray | list:
        key = f"_{name}"
        if key not in self.__dict__:
            self.__dict__[key] = [map_array(self.folder, f"{name}-{s}", dtype) for s in range(len(self.word_sizes))]
        return self.__dict__[key]

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(len(self.word_sizes)) >> np.uint64(32)).astype(np.int64)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers; -1 for words that training did not see."""
        numbers, shards = np.full(len(hashes), -1, np.int64), self.word_shard(hashes)
        for shard, known in enumerate(self._word_array("hashes", "i8")):
            own = np.flatnonzero(shards == shard)
            if len(known) and len(own):
                at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                numbers[own] = np.where(known[at] == hashes[own], at + self._offsets[shard], -1)
        return numbers

    def of_words(self, name: str, numbers: np.ndarray, dtype: str) -> np.ndarray:
        """Entries of a word array; 0 for unknown words."""
        found = np.zeros(len(numbers), np.int64)
        for shard, array in enumerate(self._word_array(name, dtype)):
            own = np.flatnonzero((numbers >= self._offsets[shard]) & (numbers < self._offsets[shard + 1]))
            found[own] = array[numbers[own] - self._offsets[shard]]
        return found

    def bigram_shard(self, first: np.ndarray, second: np.ndarray, first_counts: np.ndarray) -> np.ndarray:
        spread = np.where(first_counts > FREQUENT * self.tokens, second * 7919, 0)
        return (first + spread) % self.bigram_shards

    def count_bigrams(self, first: np.ndarray, second: np.ndarray, first_counts: np.ndarray) -> np.ndarray:
        found, shards, keys = np.zeros(len(first), np.int64), self.bigram_shard(first, second, first_counts), first << 32 | second
        if "_bigrams" not in self.__dict__:
            self.__dict__["_bigrams"] = [
                (map_array(self.folder, f"bigrams-{s}", "i8"), map_array(self.folder, f"bigram-counts-{s}", "u4"), map_array(self.folder, f"bigram-high-counts-{s}", "u4"))
                for s in range(self.bigram_shards)
            ]
        order = np.lexsort((keys, shards))
        ends = np.searchsorted(shards[order], np.arange(self.bigram_shards + 1))
        for (known, counts, high), a, b in zip(self.__dict__["_bigrams"], ends, ends[1:]):
            own = order[a:b]
            if len(known) and len(own):
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                found[own] = np.where(known[at] == keys[own], counts[at] + ((high[at].astype(np.int64) << 32) if len(high) else 0), 0)
        return found

    def score(self, texts: list[str]) -> pa.Array:
        hashes, ends = hash_tokens(texts)
        numbers = self.number(hashes)
        counts = self.of_words("counts", numbers, "i8")
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))
        probability = self.probabilities(hashes, numbers, counts, ends)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        total = lambda values: np.add.reduceat(values, starts) if len(starts) else values[:0]
        return pa.StructArray.from_arrays(
            [pa.array(ends - starts), pa.array(total((counts > 0).astype(np.int64))), pa.array(total(base)), pa.array(total(np.log10(probability)))],
            names=["n_tokens", "n_known", "base_score", "score"],
        )

    def probabilities(self, hashes: np.ndarray, numbers: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of every token after the one before it; a text begins behind an end."""
        one, two, three, four, more = self.before_counts
        cut = discounts(one, two, three, four)
        before = self.of_words("before", numbers, "i8")
        left = cut[1:] @ np.array([one, two, more]) / max(self.bigrams, 1) if self.bigrams else 1.0
        alone = np.maximum(before - cut[np.minimum(before, 3)], 0) / max(self.bigrams, 1) + left / (self.words + 1)

        end = self.number(np.array([END], np.uint64).view(np.int64))
        first = np.concatenate([end, numbers[:-1]])
        first[ends[:-1]] = end[0]
        first_counts = self.of_words("counts", first, "i8")
        cut = discounts(*self.bigram_counts)
        pair = np.zeros(len(numbers), np.int64)
        known = np.flatnonzero((first >= 0) & (numbers >= 0))
        pair[known] = self.count_bigrams(first[known], numbers[known], first_counts[known])
        mass = sum(d * self.of_words(f"followers{k}", first, "u4") for k, d in enumerate(cut[1:], 1))
        seen = np.maximum(first_counts, 1)
        together = np.maximum(pair - cut[np.minimum(pair, 3)], 0) / seen + mass / seen * alone
        return np.where(first_counts > 0, together, alone)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            yield [t or "" for t in batch.column(0).slice(start, 500).to_pylist()]


def _count_words(docs: DataFrame, shards: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, size = BigramModel("", (0,) * shards, 1, 0), [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = count_keys(np.concatenate(held))
            return to_batch(list(packets(model.word_shard(keys), keys, counts)))

        for texts in _texts(batches):
            held.append(hash_tokens(texts)[0])
            size += len(held[-1])
            if size >= FLUSH:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return docs.select("text").mapInArrow(count, PACKET)


def train_bigram_model(docs: DataFrame, folder: str) -> BigramModel:
    """Count the words and bigrams of all texts and write the model's arrays to a new shared folder.

    Null texts count as empty; every text adds an end token. A training set
    without rows gives a model that finds all words equally unknown.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_shards, bigram_shards = max(1, math.ceil(size / WORD_SHARD)), max(1, math.ceil(size / BIGRAM_SHARD))

    def write_words(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = count_keys(*unpack(table.to_pylist()))
        save_array(folder, f"hashes-{key[0].as_py()}", keys)
        save_array(folder, f"counts-{key[0].as_py()}", counts)
        return pa.table({"shard": [key[0].as_py()], "words": [len(keys)], "tokens": [int(counts.sum())]})

    written = _count_words(docs, word_shards).groupBy("shard").applyInArrow(write_words, "shard long, words long, tokens long")
    sizes = {r.shard: r for r in written.collect()}
    word_sizes = tuple(sizes[s].words if s in sizes else 0 for s in range(word_shards))
    model = BigramModel(folder, word_sizes, bigram_shards, sum(r.tokens for r in sizes.values()))
    if model.words >= MOST_WORDS:
        raise ValueError(f"{model.words} different words; a bigram holds two word numbers below {MOST_WORDS}")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = count_keys(np.concatenate(held))
            first = keys >> 32
            shards = model.bigram_shard(first, keys & 0xFFFFFFFF, model.of_words("counts", first, "i8"))
            return to_batch(list(packets(shards, keys, counts)))

        end = model.number(np.array([END], np.uint64).view(np.int64))
        for texts in _texts(batches):
            hashes, ends = hash_tokens(texts)
            numbers = model.number(hashes)
            first = np.concatenate([end, numbers[:-1]])
            first[ends[:-1]] = end[0]
            held.append(first << 32 | numbers)
            size += len(numbers)
            if size >= FLUSH:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    offsets = model._offsets

    def write_bigrams(key: tuple, table: pa.Table) -> pa.Table:
        """Kind 0: words before each word; 1 to 3: followers seen once, twice, more often; 9: bigrams by count."""
        keys, counts = count_keys(*unpack(table.to_pylist()))
        save_array(folder, f"bigrams-{key[0].as_py()}", keys)
        save_array(folder, f"bigram-counts-{key[0].as_py()}", counts.astype(np.uint32))
        if (high := counts >> 32).any():  # counts that need more than 32 bits are rare
            save_array(folder, f"bigram-high-counts-{key[0].as_py()}", high.astype(np.uint32))
        shard_of = lambda numbers: np.searchsorted(offsets, numbers, "right") - 1
        second, times = count_keys(keys & 0xFFFFFFFF)
        rows = list(packets(shard_of(second), second, times))
        for kind in (1, 2, 3):
            first, times = count_keys(keys[np.minimum(counts, 3) == kind] >> 32)
            rows += packets(shard_of(first), first, times, kind)
        by_count = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        return pa.Table.from_batches([to_batch(rows + list(packets(np.full(5, -1), np.arange(1, 6), by_count, 9)))])

    pairs = docs.select("text").mapInArrow(count_pairs, PACKET)
    summed = pairs.groupBy("shard").applyInArrow(write_bigrams, PACKET)

    def write_neighbours(key: tuple, table: pa.Table) -> pa.Table:
        shard, rows = key[0].as_py(), table.to_pylist()
        if shard < 0:
            numbers, counts = count_keys(*unpack(rows))
            return pa.table({"what": ["bigrams"] * len(numbers), "times": numbers, "entries": counts})
        for kind, name in enumerate(["before", "followers1", "followers2", "followers3"]):
            numbers, counts = count_keys(*unpack([r for r in rows if r["kind"] == kind]))
            array = np.zeros(word_sizes[shard], np.int64)
            array[numbers - offsets[shard]] = counts
            save_array(folder, f"{name}-{shard}", array if not kind else array.astype(np.uint32))
            if not kind:
                times = np.bincount(np.minimum(array, 5), minlength=6)[1:]
        return pa.table({"what": ["before"] * 5, "times": np.arange(1, 6), "entries": times})

    tallies = summed.groupBy("shard").applyInArrow(write_neighbours, "what string, times long, entries long")
    tally = {(r.what, r.times): r.entries for r in tallies.groupBy("what", "times").agg(F.sum("entries").alias("entries")).collect()}
    bigram, before = ([tally.get((what, k), 0) for k in range(1, 6)] for what in ("bigrams", "before"))
    return BigramModel(
        folder, word_sizes, bigram_shards, model.tokens, tuple(bigram[:4]), (*before[:4], sum(before[2:])), sum(bigram)
    )


@lru_cache(maxsize=1)
def _opened(model: BigramModel) -> BigramModel:
    """One model per worker, so that its arrays are mapped once."""
    return model


def score_text(text: Column, model: BigramModel) -> Column:
    """Struct of n_tokens, n_known (tokens seen in training), base_score (add-one word frequencies)
    and score (the model), both log10 probabilities of the whole text. Null is an empty text: one end token."""
    fields = "struct<n_tokens: long, n_known: long, base_score: double, score: double>"
    return text_function(lambda texts: _opened(model).score(texts), fields)(text)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the six sevenths of documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    unseen = held_out(F.col("doc_id"), 7, 2)
    model = train_bigram_model(docs.where(~unseen), run_dir(spark, "bigram-model"))
    scored = docs.select("doc_id", unseen.alias("held_out"), score_text(F.col("text"), model).alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"
    )
