"""Collocations: phrases whose words occur together far more often than apart.

A phrase can only be frequent if all shorter phrases in it are. So words are counted
first, then pairs of frequent words and triples of frequent pairs by a hash, then all
phrases that consist of such pairs and triples, exactly. Frequent ones are looked up in
filters of a fixed number of bits. They never hide one; where very many are frequent
they only let more rare ones through to be counted.

Each task counts into a burstable trie of hash tables. A table that grows too large
bursts: words that begin many of its phrases get tables of their own. When the trie
holds too much, its subtrees leave it as sorted runs. Spark merges the runs by
phrase prefix; prefixes that make up a large part of all text are split over
several partitions.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geofleet.llm.bits import bit_table, may_hold
from geofleet.llm.storage import stored
from geofleet.sources.tables import read_table

LEAST_COUNT = 30
LONGER = (2, 3, 4)
MOST_INSIDE_PERCENT = 80
PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
# Spaces part words. The marks that end a piece of text all become one of them, standing alone.
BREAK = b"."
TO_PIECES = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" " + BREAK * 9)

WORD_BITS = 21  # three word numbers fit into one key
MAX_WORDS = 1 << 19  # a task starts a new numbering above this
BURST = 50_000
BURST_SHARE = 200  # a first word with over one 200th of a full table's entries leaves it
MAX_ENTRIES = 1_200_000
RUN_BYTES = 3_000_000
PART_BYTES = 1_000_000
RUN_ROWS = 100_000
HEAVY_SHARE = 0.001  # so there are at most a thousand heavy prefixes
SPREAD = 64
RUNS = "prefix string, rest string, slot int, n long"


class WordNumbers:
    """Numbers for the words of each language, in the order they are met; 0 ends a piece of text."""

    def __init__(self) -> None:
        self.words, self.langs, self.marks, self.tables = [b""], [None], array("Q", [0]), {}

    def number(self, lang: str, text: bytes) -> np.ndarray:
        """The numbers of words parted by spaces."""
        table = self.tables.setdefault(lang, {b"": -1, BREAK: 0})
        coded = pc.split_pattern(pa.array([text], pa.large_binary()), " ").values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        for word in distinct:
            if word not in table:
                table[word] = len(self.words)
                self.words.append(word)
                self.langs.append(lang)
                self.marks.append(xxhash.xxh64_intdigest(word, 42))
        numbers = np.fromiter(map(table.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        return numbers[numbers >= 0]


class Container:
    """Counts by key, a key being up to three packed word numbers.

    All start in one hash table. When it grows too large it bursts: first words with
    many entries get containers of their own, where keys are one word shorter.
    """

    __slots__ = ("counts", "parts", "limit")

    def __init__(self, limit: int) -> None:
        self.counts, self.parts, self.limit = Counter(), {}, limit

    def add(self, keys: np.ndarray, words: int) -> None:
        """Count sorted keys of so many words."""
        if self.parts:
            shift = WORD_BITS * (words - 1)
            firsts = np.array(sorted(self.parts), np.int64)
            starts, ends = np.searchsorted(keys, firsts << shift), np.searchsorted(keys, firsts + 1 << shift)
            here = np.ones(len(keys), bool)
            for first, start, end in zip(firsts.tolist(), starts.tolist(), ends.tolist()):
                if start < end:
                    self.parts[first].add(keys[start:end] & (1 << shift) - 1, words - 1)
                    here[start:end] = False
            keys = keys[here]
        self.counts.update(keys.tolist())
        if words > 1 and len(self.counts) > self.limit:
            self._burst(WORD_BITS * (words - 1))

    def _burst(self, shift: int) -> None:
        keys = np.fromiter(self.counts, np.int64, len(self.counts))
        firsts, entries = np.unique(keys >> shift, return_counts=True)
        large = firsts[entries * BURST_SHARE > self.limit]
        for key in keys[np.isin(keys >> shift, large)].tolist():
            first = key >> shift
            part = self.parts.get(first) or self.parts.setdefault(first, Container(self.limit))
            part.counts[key & (1 << shift) - 1] = self.counts.pop(key)
        if len(self.counts) > self.limit // 2:
            self.limit *= 2  # many first words with few entries each

    def size(self) -> int:
        return len(self.counts) + sum(part.size() for part in self.parts.values())

    def runs(self, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys and counts of each subtree, sorted."""
        keys = np.fromiter(self.counts, np.int64, len(self.counts))
        order = np.argsort(keys)
        yield keys[order], np.fromiter(self.counts.values(), np.int64, len(keys))[order]
        for first, part in sorted(self.parts.items()):
            for keys, counts in part.runs(words - 1):
                yield first << WORD_BITS * (words - 1) | keys, counts


class PhraseTrie:
    """Counts of phrases of one size. Those of more than three words stand under their first one, others under the number 0."""

    def __init__(self, size: int, burst: int) -> None:
        self.size, self.burst, self.roots = size, burst, {}

    def add(self, phrases: list[np.ndarray]) -> None:
        """Count phrases, given as one array for each place in them."""
        first, *others = phrases if self.size > 3 else [np.zeros_like(phrases[0]), *phrases]
        keys = np.zeros_like(first)
        for numbers in others:
            keys = keys << WORD_BITS | numbers
        order = np.lexsort((keys, first)) if self.size > 3 else np.argsort(keys)
        first, keys = first[order], keys[order]
        starts = np.flatnonzero(np.diff(first, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(first)]):
            root = self.roots.get(int(first[start])) or self.roots.setdefault(int(first[start]), Container(self.burst))
            root.add(keys[start:end], len(others))

    def entries(self) -> int:
        return sum(root.size() for root in self.roots.values())

    def spill(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Take out all subtrees, each as a sorted run: phrases, as one array for each place, and counts."""
        words = self.size - 1 if self.size > 3 else self.size
        runs = [(first, *run) for first, root in sorted(self.roots.items()) for run in root.runs(words)]
        self.roots = {}
        keys, counts = (np.concatenate([np.array([], np.int64), *(run[i] for run in runs)]) for i in (1, 2))
        places = [keys >> WORD_BITS * (words - 1 - i) & (1 << WORD_BITS) - 1 for i in range(words)]
        if self.size > 3:
            places.insert(0, np.repeat([run[0] for run in runs], [len(run[1]) for run in runs]).astype(np.int64))
        return places, counts


def phrase_marks(numbers: WordNumbers, phrases: list[np.ndarray]) -> np.ndarray:
    """64 bits for each phrase, from those of its words turned by their place. The language plays no part."""
    marks = np.array(numbers.marks, np.uint64)
    found = marks[phrases[0]]
    for place, words in enumerate(phrases[1:], 1):
        word = marks[words]
        found = found ^ (word << np.uint64(16 * place) | word >> np.uint64(64 - 16 * place))
    return found


@dataclass
class PhraseFilter:
    """Phrases of ``size`` words that may be frequent, as a bit table of their marks, and the marks of very frequent ones."""

    size: int
    table: np.ndarray
    heavy: np.ndarray = field(default_factory=lambda: np.array([], np.uint64))


def text_parts(text: bytes) -> Iterator[bytes]:
    """A text with its words and BREAK between spaces, in parts of bounded size where it has pieces."""
    text = text.lower().translate(TO_PIECES)  # bytes know only A-Z as upper case
    start = 0
    while start < len(text):
        end = text.find(BREAK, start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(BREAK, b" " + BREAK + b" ")
        start = end


def count_texts(
    batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...], known: tuple[PhraseFilter, ...], burst: int, most: int
) -> Iterator[tuple[WordNumbers, list[np.ndarray], np.ndarray]]:
    """The phrase counts of one task as sorted runs: numbered words, phrases and counts. Batches hold languages and texts.

    Only phrases that consist of known ones are counted; ``known`` has the filter of the shortest first.
    """
    numbers, tries, held, waiting = WordNumbers(), [PhraseTrie(size, burst) for size in sizes], {}, 0

    def add() -> None:
        end = np.zeros(max(sizes), np.int64)
        ids = np.concatenate([x for lang, parts in held.items() for x in (numbers.number(lang, (b" " + BREAK + b" ").join(parts)), end)])
        begins = {1: ids != 0}  # by size: whether such a phrase begins here, and may be frequent as far as that is known

        def made_of_known(size: int) -> np.ndarray:
            """Where phrases begin whose parts all may be frequent: the longest parts known, one word apart."""
            part = max(known_size for known_size in begins if known_size <= size)
            end = len(ids) - size + 1
            return np.flatnonzero(np.logical_and.reduce([begins[part][i : end + i] for i in range(size - part + 1)]))

        for phrases in known:
            at, held_here = made_of_known(phrases.size), np.zeros(len(ids), bool)
            held_here[at] = may_hold(phrases.table, phrase_marks(numbers, [ids[at + i] for i in range(phrases.size)]))
            begins[phrases.size] = held_here
        for trie in tries:
            at = made_of_known(trie.size)
            trie.add([ids[at + i] for i in range(trie.size)])

    def spill() -> Iterator[tuple[WordNumbers, list[np.ndarray], np.ndarray]]:
        for trie in tries:
            places, counts = trie.spill()
            for start in range(0, len(counts), RUN_ROWS):
                yield numbers, [p[start : start + RUN_ROWS] for p in places], counts[start : start + RUN_ROWS]

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            for part in text_parts(text.as_py() or b""):
                held.setdefault(lang, []).append(part)
                waiting += len(part)
                if waiting < RUN_BYTES:
                    continue
                add()
                held, waiting = {}, 0
                if len(numbers.words) > MAX_WORDS or sum(trie.entries() for trie in tries) > most:
                    yield from spill()
                if len(numbers.words) > MAX_WORDS:
                    numbers = WordNumbers()
    if held:
        add()
    yield from spill()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")


def count_marks(docs: DataFrame, size: int, known: PhraseFilter, burst: int = BURST, most: int = MAX_ENTRIES) -> DataFrame:
    """(mark, n): phrases of ``size`` words counted by their marks. Phrases that share one are counted together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, places, counts in count_texts(batches, (size,), (known,), burst, most):
            yield pa.record_batch({"mark": pa.array(phrase_marks(numbers, places).view(np.int64)), "n": pa.array(counts)})

    return _texts(docs).mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], known: tuple[PhraseFilter, ...] = (), burst: int = BURST, most: int = MAX_ENTRIES) -> DataFrame:
    """(lang, phrase, size, n) of all phrases in ``docs`` (lang, text) with one of ``sizes`` as their number of words.

    With filters, the shortest phrases' first, only phrases that consist of known ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, places, counts in count_texts(batches, sizes, known, burst, most):
            words = pa.array(numbers.words, pa.binary()).cast(pa.string())
            texts = [words.take(pa.array(p)) for p in places]
            slot = np.zeros(len(counts), np.int32)
            head = known[0].size if known else max(1, len(texts) - 1)
            if known and len(places) > head:
                heavy = np.isin(phrase_marks(numbers, places[:head]), known[0].heavy)
                slot[heavy] = phrase_marks(numbers, places[-1:])[heavy] % np.uint64(SPREAD)
            start = pc.binary_join_element_wise(*texts[:head], " ")
            yield pa.record_batch({
                "prefix": pc.binary_join_element_wise(pa.array(numbers.langs, pa.string()).take(pa.array(places[0])), start, "\t"),
                "rest": pc.binary_join_element_wise(*texts[head:], " ") if texts[head:] else pa.array([""] * len(counts), pa.string()),
                "slot": pa.array(slot), "n": pa.array(counts),
            })

    merged = _texts(docs).mapInArrow(count, RUNS).repartition("prefix", "slot").groupBy("prefix", "slot", "rest").agg(F.sum("n").alias("n"))
    # The language may hold a tab, the words don't.
    start = F.substring_index("prefix", "\t", -1)
    lang = F.substring(F.col("prefix"), F.lit(1), F.length("prefix") - F.length(start) - 1)
    phrase = F.when(F.col("rest") == "", start).otherwise(F.concat_ws(" ", start, "rest"))
    return merged.select(lang.alias("lang"), phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("size"), "n")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases that occur ``least`` times, and (lang, n), the words of each language."""
    counted = count_phrases(docs, (1,))
    # All rare words of a language are one row.
    frequent = F.when(F.col("n") >= least, F.col("phrase")).alias("phrase")
    tally = stored(counted.groupBy("lang", frequent, "size").agg(F.sum("n").alias("n")))
    totals = tally.groupBy("lang").agg(F.sum("n").alias("n"))
    total = tally.agg(F.sum("n")).first()[0] or 0
    single = tally.where(F.col("phrase").isNotNull())
    words = PhraseFilter(1, bit_table(single, F.xxhash64("phrase")))
    pairs = stored(count_marks(docs, 2, words).where(F.col("n") >= least))
    heavy = pairs.where(F.col("n") > HEAVY_SHARE * total).select("mark").toArrow()["mark"].to_numpy().view(np.uint64)
    known_pairs = PhraseFilter(2, bit_table(pairs, F.col("mark")), heavy)
    triples = count_marks(docs, 3, known_pairs).where(F.col("n") >= least)
    longer = count_phrases(docs, LONGER, (known_pairs, PhraseFilter(3, bit_table(triples, F.col("mark")))))
    return single.union(stored(longer.where(F.col("n") >= least))), totals


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text; a null language is ``und``, a null text has no words,
    other columns are ignored, and repeated rows count as often as they occur. ``a``
    is how often the phrase occurs, ``l`` and ``r`` how often its two parts do where
    they are cut, ``n`` the number of words in the language. The score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest (ties: the
    first). Phrases that mostly occur inside a longer one are left out. Equal scores
    rank by ``a``, then in the order of the phrases' UTF-8 bytes.
    """
    phrases, totals = frequent_phrases(docs, least)
    longer = phrases.where("size > 1").withColumnRenamed("n", "a")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    part = lambda side: phrases.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side))
    cuts = cuts.withColumn("l_part", F.call_function("substring_index", "phrase", F.lit(" "), "k")).withColumn(
        "r_part", F.call_function("substring_index", "phrase", F.lit(" "), F.col("k") - F.col("size"))
    )
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: F.array_join(F.slice(words, start, size), " ")
    )))
    around = longer.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * MOST_INSIDE_PERCENT)
    )
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in the whole documents table."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
