"""Token counts of whole texts for a byte-fallback BPE vocabulary, by a finite-state transducer.

A piece sequence is the BPE encoding of a text exactly if each two neighbouring
pieces are the encoding of their joined text: the first merge across a boundary
would also happen with the two alone. So the last piece of each prefix is the
one piece that fits behind the last piece of a shorter prefix, and what can
still change is finite: the piece beginnings that the text so far leaves open,
each with the piece before it. These are the states. A transition reads one
character and carries the change in the number of pieces.

No piece holds a space behind another character, so the transducer is back in
its start state before every such space. A text is cut there into chunks; the
map of a chunk from the start state is a constant (start state, pieces), and
composing maps adds their counts: one running sum over all chunks of a batch,
read at the ends of its texts. States are made when first needed.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.texts import text_function
from geofleet.sources.tables import read_table

SPACE = "▁"
NEVER = float("inf")
CHUNKS = re.compile(" *[^ ]+| +")
# Entries kept per worker before a table starts anew; they bound its memory.
MAX_CHUNKS = 300_000
MAX_TRANSITIONS = 600_000
CONTEXT_WINDOW = 4096


class _Node:
    """A piece beginning in the trie of all pieces."""

    __slots__ = ("following", "piece")

    def __init__(self) -> None:
        self.following: dict[str, _Node] = {}
        self.piece: str | None = None


class _State:
    """Open piece beginnings: (trie node, piece before it, pieces up to it less pieces so far)."""

    __slots__ = ("open", "steps")

    def __init__(self, open_starts: tuple) -> None:
        self.open = open_starts
        self.steps: dict[str, tuple[_State, int]] = {}


class TokenTransducer:
    """Counts pieces of a BPE vocabulary given as {piece: score}; unknown characters cost one per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.ranks = {piece: -score for piece, score in scores.items()}
        # Two characters that no piece holds side by side always have a boundary between them.
        self.inner_pairs = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        self.root = _Node()
        for piece in scores:
            node = self.root
            for char in piece:
                node = node.following.setdefault(char, _Node())
            node.piece = piece
        self.fits: dict[tuple[str, str], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.start = _State(((self.root, "", 0),))
        self.states: dict[tuple, _State] = {}
        self.transitions = 0

    def _uncut(self, text: str, cut: int) -> bool:
        """Whether BPE ends with one boundary, at ``cut`` (0: with none).

        Joins the best-scored neighbours, leftmost first; stops at a join across the cut.
        """
        rank, bounds = self.ranks.get, list(range(len(text) + 1))
        ranks = [rank(text[i : i + 2], NEVER) for i in range(len(text) - 1)]
        while len(ranks) > bool(cut):
            best = min(ranks)
            at = ranks.index(best)
            if best == NEVER or bounds[at + 1] == cut:
                return False
            del bounds[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank(text[bounds[at] : bounds[at + 2]], NEVER)
            if at:
                ranks[at - 1] = rank(text[bounds[at - 1] : bounds[at + 1]], NEVER)
        return not cut or ranks[0] == NEVER

    def _follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can stand behind ``before`` in an encoding."""
        known = self.fits.get((before, piece))
        if known is None:
            if before and before[-1] + piece[0] not in self.inner_pairs:
                known = self._follows("", piece)
            else:
                known = self._uncut(before + piece, len(before))
            self.fits[before, piece] = known
        return known

    def _step(self, state: _State, char: str) -> tuple[_State, int]:
        piece, change, still_open = None, 0, []
        for node, before, behind in state.open:
            longer = node.following.get(char)
            if node is self.root:
                found, cost = char, 1 if char in self.ranks else len(char.encode("utf-8", "surrogatepass"))
            else:
                found, cost = longer and longer.piece, 1
            if piece is None and found and self._follows(before, found):
                piece, change = found, behind + cost
            if longer and longer.following:
                still_open.append((longer, before, behind))
        starts = tuple((node, before, behind - change) for node, before, behind in still_open)
        starts += ((self.root, piece, 0),)
        following = self.states.setdefault(starts, _State(starts))
        state.steps[char] = following, change
        self.transitions += 1
        return following, change

    def count(self, chunk: str) -> int:
        """Pieces of a chunk that begins in the start state."""
        if self.transitions > MAX_TRANSITIONS:
            self._restart()
            self.fits.clear()
        state, total = self.start, 0
        for char in chunk:
            step = state.steps.get(char) or self._step(state, char)
            state = step[0]
            total += step[1]
        return total


class ChunkCounts(dict):
    """Pieces by chunk, counted by the transducer when first seen."""

    def __init__(self, transducer: TokenTransducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        if len(self) >= MAX_CHUNKS:
            self.clear()
        count = self.transducer.count(chunk.replace(" ", SPACE))
        if len(chunk) <= 64:
            self[chunk] = count
        return count


@lru_cache(maxsize=2)
def _load(model: bytes) -> ChunkCounts:
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    ordinary = (
        i
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))
    )
    return ChunkCounts(TokenTransducer({vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in ordinary}))


def count_batch(texts: list[str], counts: ChunkCounts) -> np.ndarray:
    """Pieces per text: the running sum over the chunks of all texts, taken at the texts' ends."""
    per_chunk: list[int] = []
    ends = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        if text:
            # The vocabulary puts one space before every text.
            per_chunk.extend(map(counts.__getitem__, CHUNKS.findall(" " + text.replace(SPACE, " "))))
        ends[i + 1] = len(per_chunk)
    running = np.concatenate([[0], np.cumsum(np.array(per_chunk, np.int64))])
    return np.diff(running[ends])


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens (long) of each text under a SentencePiece BPE model with byte fallback.

    No begin or end tokens are added and special strings inside a text are
    ordinary text. The model must keep texts as they are but for one added
    leading space (identity normaliser). Null and empty texts have 0 tokens.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    return text_function(lambda texts: pa.array(count_batch(texts, _load(model))), "long")(text)


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context window."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model_file).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_WINDOW)
