"""Byte-level BPE: texts to token ids and back.

A word is encoded in two small arrays: its parts, and for each two neighbouring
parts the rank of their merge. The lowest rank is looked up by a scan, the boundary
there deleted, and the ranks beside it refreshed, until no merge is left. All new
words of a batch are rows of one such pair of arrays and take each step together.
Words over LONG_WORD bytes keep their boundaries in a linked list and the ranks in
a heap, which gives the same merges without a scan for each.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.texts import array_function, text_function
from geofleet.sources.tables import read_table

NEVER = (1 << 31) - 1
NO_PART = -1
LONG_WORD = 200
# Words merged together; few enough for their arrays to stay in the processor's cache.
GROUP = 4096
# Chunks and words whose ids a worker keeps; beyond that it keeps those of the latest texts.
MAX_CHUNKS = 300_000
# White space as the vocabulary's split rule knows it.
BLANK = r"\t-\r \x85\xa0  -     　"
# The split rule never joins a visible character with white space behind it,
# so a text may be cut there and each chunk be encoded once.
CHUNKS = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable Latin-1
    characters for themselves, the other bytes in order from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary with ranked merges, read from a ``tokenizer.json``."""

    def __init__(self, spec: dict) -> None:
        codes = byte_characters()
        as_bytes = lambda token: bytes(codes[c] for c in token)
        model = spec["model"]
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # By the bytes that a merge makes: its rank, and the length of its left part.
        self.ranks = {as_bytes(a + b): (rank, len(a)) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        keys = np.array([self.ids[as_bytes(a)] << 32 | self.ids[as_bytes(b)] for a, b in pairs] + [1 << 62])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.makes = np.array([self.ids[as_bytes(a + b)] for a, b in pairs] + [NO_PART], np.int32)  # by rank
        self.byte_pair_ranks = self._pair_ranks(self.byte_ids[:, None], self.byte_ids)
        self.chunks = {special: np.array([i], np.int32).tobytes() for special, i in self.special.items()}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two parts."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pair_keys, wanted)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], np.int32(NEVER))

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words of similar length."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        # One column more than the longest word has, so that every deletion has something to move up.
        parts = np.full((len(words), width + 1), NO_PART, np.int32)
        parts[:, :width] = np.where(np.arange(width) < lengths[:, None], self.byte_ids[text], NO_PART)
        ranks = np.full((len(words), width + 1), NEVER, np.int32)
        inside = np.arange(1, width) < lengths[:, None]
        ranks[:, : width - 1] = np.where(inside, self.byte_pair_ranks[text[:, :-1], text[:, 1:]], np.int32(NEVER))
        done = [b""] * len(words)
        word = np.arange(len(words))
        columns = np.arange(width + 1)
        while len(word):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(word)), at]
            ended = lowest == NEVER
            for i in np.flatnonzero(ended):
                done[word[i]] = parts[i, : lengths[word[i]]].tobytes()
            word, at, parts, ranks = word[~ended], at[~ended], parts[~ended], ranks[~ended]
            rows, made = np.arange(len(word)), self.makes[lowest[~ended]]
            behind = columns[:-1] > at[:, None]
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(behind, ranks[:, 1:], ranks[:, :-1])
            parts[rows, at] = made
            lengths[word] -= 1
            ranks[rows, at] = self._pair_ranks(made, parts[rows, at + 1])
            inner = at > 0
            rows, at = rows[inner], at[inner]
            ranks[rows, at - 1] = self._pair_ranks(parts[rows, at - 1], made[inner])
        return done

    def words(self, words: list[str]) -> dict[str, bytes]:
        """Packed token ids by word of the split rule."""
        coded = sorted(((word.encode(), word) for word in words), key=lambda pair: len(pair[0]))
        long = bisect_right(coded, LONG_WORD, key=lambda pair: len(pair[0]))
        found = {word: self._merge_long(code) for code, word in coded[long:]}
        for start in range(0, long, GROUP):
            group = coded[start : min(start + GROUP, long)]
            found.update(zip((word for _, word in group), self._merge_short([code for code, _ in group])))
        return found

    def _rank(self, word: bytes, a: int, b: int, c: int) -> int:
        """Rank of the merge of word[a:b] and word[b:c]."""
        found = self.ranks.get(word[a:c])
        return found[0] if found and found[1] == b - a else NEVER

    def _merge_long(self, word: bytes) -> bytes:
        n = len(word)
        after, before = list(range(1, n + 2)), list(range(-1, n))  # the next and previous boundary of each boundary
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if 0 <= a < n and after[a] < n:
                b = after[a]
                c = after[b]
                if (found := self._rank(word, a, b, c)) != NEVER:
                    heapq.heappush(heap, (found, a, b, c))

        for i in range(n):
            offer(i)
        gone = bytearray(n + 1)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if gone[a] or gone[b] or after[a] != b or after[b] != c:
                continue
            gone[b] = 1
            after[a], before[c] = c, a
            offer(a)
            offer(before[a])
        bounds = [i for i in range(n + 1) if not gone[i]]
        return np.array([self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; special tokens written in one become their own ids."""
        split, known = [self._split(text) for text in texts], self.chunks
        seen = set().union(*split)
        new = {chunk: WORDS.findall(chunk) for chunk in seen if chunk not in known}
        known |= self.words([word for word in set().union(*new.values()) if word not in known])
        known |= {chunk: b"".join(map(known.__getitem__, words)) for chunk, words in new.items()}
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32) for chunks in split]
        if len(known) > MAX_CHUNKS:
            self.chunks = {chunk: known[chunk] for chunk in seen | self.special.keys()}
        return encoded

    def _split(self, text: str) -> list[str]:
        if not any(special in text for special in self.special):
            return CHUNKS.findall(text)
        parts = enumerate(self.special_split.split(text))
        return [chunk for i, part in parts for chunk in ([part] if i % 2 else CHUNKS.findall(part))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(tokenizer_json: bytes) -> ByteBpe:
    return ByteBpe(json.loads(tokenizer_json))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.array([], np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def encode_text(text: Column, tokenizer_file: str) -> Column:
    """Token ids (array<int>) of each whole text; null and empty texts have none.

    No special tokens are added, nothing is cut or padded; the string of a special
    token inside a text becomes that token.
    """
    with open(tokenizer_file, "rb") as f:
        spec = f.read()
    return text_function(lambda texts: _lists(load(spec).encode(texts)), "array<int>")(text)


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text of each list of token ids; null and empty lists give an empty text."""
    with open(tokenizer_file, "rb") as f:
        spec = f.read()
    return array_function(lambda lists: pa.array([load(spec).decode(x) for x in lists], pa.string()), "string")(ids)


def encode_and_decode(text: Column, tokenizer_file: str) -> Column:
    """Struct of the token ids of each text and the text they decode to, in one pass over the texts."""
    with open(tokenizer_file, "rb") as f:
        spec = f.read()

    def both(texts: list[str]) -> pa.Array:
        vocabulary = load(spec)
        ids = vocabulary.encode(texts)
        decoded = pa.array([vocabulary.decode(x) for x in ids], pa.string())
        return pa.StructArray.from_arrays([_lists(ids), decoded], names=["ids", "decoded"])

    return text_function(both, "struct<ids: array<int>, decoded: string>")(text)


def token_round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the ids and of the text that came back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), tokenizer_file).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return token_round_trip(read_table(spark, data_dir, "documents"))
