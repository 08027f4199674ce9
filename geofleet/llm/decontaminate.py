"""Finding and removing passages of test items in training texts.

The words of all test items form one generalised suffix automaton. A document's
words are streamed through it, which gives at each word the longest run ending
there that some item contains. A run of WINDOW words is a leak, and so is the
whole of a shorter item.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.arrays import map_array, save_array
from geofleet.llm.texts import text_function
from geofleet.session import run_dir
from geofleet.sources.tables import read_table

WINDOW = 10
# Items are matched in blocks of about this many bytes.
BLOCK_BYTES = 16_000_000
# A document with a larger share of leaked words is dropped, from others the leaks are cut out.
MAX_COVERAGE = 0.5
# Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
NOT_IN_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

RESULT = "struct<n_words: long, spans: array<struct<first: int, last: int>>, items: array<string>>"
RESULT_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8").lower().translate(NOT_IN_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of test items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int) -> None:
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in split_words(text or "")]) for item, text in items]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items by the state of each window, with the window's length.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in sequences:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                size = window if i + 1 >= window else i + 1 if i + 1 == len(words) else 0
                if size:
                    self.windows.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(item)
        self.shortest = min((min(window, len(words)) for _, words in sequences if words), default=0)
        self.found: dict[int, list[tuple[int, set[str]]]] = {}

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return state

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, state: int) -> int:
        """Give the shorter runs of a state a state of their own."""
        shorter = self._add(dict(self.next[state]), self.length[at] + 1, self.link[state])
        self.link[state] = shorter
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a state's runs."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _ending(self, state: int) -> list[tuple[int, set[str]]]:
        """Windows that are ends of a state's longest run, with their items."""
        if state not in self.found:
            ends, at = [], state
            while at > 0:
                ends += self.windows.get(at, {}).items()
                at = self.link[at]
            self.found[state] = ends
        return self.found[state]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint spans (first and last word) that leaked, and the items they come from."""
        numbers = np.array([self.numbers.get(w, -1) for w in words], np.int64)
        # A leak lies within a run of words that the items know.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], numbers >= 0, [False]])))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if not self.shortest or end - start < self.shortest:
                continue
            state = length = 0
            for i, word in enumerate(numbers[start:end].tolist(), start):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state, length = self.next[state][word], length + 1
                for size, sources in self._ending(state):
                    if size <= length:
                        items |= sources
                        first = i - size + 1
                        while spans and spans[-1][1] >= first - 1:
                            first = min(first, spans.pop()[0])
                        spans.append((first, i))
        return spans, items


@dataclass(frozen=True)
class ItemBlocks:
    """Test items in a shared folder, in blocks that workers load one at a time."""

    folder: str
    count: int


@lru_cache(maxsize=4)
def _automaton(blocks: ItemBlocks, block: int, window: int) -> ItemAutomaton:
    stored = map_array(blocks.folder, f"items-{block}", "u1").tobytes()
    return ItemAutomaton(tuple((i["item_id"], i["text"]) for i in json.loads(stored or b"[]")), window)


def store_items(items: DataFrame) -> ItemBlocks:
    """Write the items (item_id, text) to a new shared folder in blocks of about BLOCK_BYTES; repeated rows count once."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    blocks = ItemBlocks(run_dir(items.sparkSession, "test-items"), max(1, math.ceil(size / BLOCK_BYTES)))

    def write(key: tuple, table: pa.Table) -> pa.Table:
        found = json.dumps(table.select(["item_id", "text"]).to_pylist()).encode()
        save_array(blocks.folder, f"items-{key[0].as_py()}", np.frombuffer(found, np.uint8))
        return pa.table({"items": [len(table)]})

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks.count)).alias("block")
    rows.select("item_id", "text", block).groupBy("block").applyInArrow(write, "items long").agg(F.sum("items")).collect()
    return blocks


def _match_texts(texts: list[str], blocks: ItemBlocks, window: int) -> list[dict]:
    """Number of words, spans (first and last word, per block of items) and items that leaked, for each text."""
    words = [split_words(text) for text in texts]
    rows = [{"n_words": len(w), "spans": [], "items": set()} for w in words]
    for block in range(blocks.count):
        automaton = _automaton(blocks, block, window)
        for row, own in zip(rows, words):
            spans, found = automaton.match(own)
            row["spans"] += [{"first": a, "last": b} for a, b in spans]
            row["items"] |= found
    return [{**row, "items": sorted(i for i in row["items"] if i is not None)} for row in rows]


def leaks(text: Column, items: DataFrame, window: int = WINDOW) -> Column:
    """Struct of n_words, spans (first and last word, per block of items) and items that leaked into a text.

    Null and empty texts have no words. Any number of items is handled, block by block.
    The words of an item without an id leak like others, but it has no name to list.
    """
    blocks = store_items(items)
    return text_function(lambda texts: pa.array(_match_texts(texts, blocks, window), RESULT_TYPE), RESULT)(text)


def leaked_words(spans: Column) -> Column:
    """Number of words in any of the spans, which may overlap."""
    places = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    return F.size(F.array_distinct(places)).cast("long")


def cut_spans(text: str, spans: list) -> str:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        kept.append(text[at : max(at, places[first][0])])
        at = max(at, places[last][1])
    return "".join([*kept, text[at:]])


def _cut_texts(texts: list[str], blocks: ItemBlocks, window: int) -> pa.Array:
    """Words, leaked words and, for texts with leaks, the text without them."""
    rows = []
    for text, found in zip(texts, _match_texts(texts, blocks, window)):
        hit = len(set().union(*(range(s["first"], s["last"] + 1) for s in found["spans"])))
        rows.append({"n_words": found["n_words"], "n_hit": hit, "rest": cut_spans(text, found["spans"]) if hit else None})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("rest", pa.string())]))


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents without leaked passages: the passages are cut out of the text, and a
    document of which they cover more than ``max_coverage`` is dropped. Keeps all columns."""
    blocks = store_items(items)
    cut = text_function(lambda texts: _cut_texts(texts, blocks, window), "struct<n_words: long, n_hit: long, rest: string>")
    # Taken for deterministic, the function would run once for the filter and again for the result.
    marked = docs.select(F.struct("*").alias("doc"), cut.asNondeterministic()(F.col("text")).alias("leak"))
    kept = marked.where(F.col("leak.n_hit") <= max_coverage * F.col("leak.n_words"))
    text = F.coalesce("leak.rest", "doc.text").alias("text")
    return kept.select(*(text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside test-item passages, and the items they come from."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = docs.select("doc_id", leaks(F.col("text"), items).alias("leak"))
    sources = F.array_sort(F.array_distinct("leak.items"))
    return found.select(
        "doc_id",
        "leak.n_words",
        leaked_words(F.col("leak.spans")).alias("n_hit"),
        F.size(sources).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", sources), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
