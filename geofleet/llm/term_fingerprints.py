"""I-Match fingerprints: which middle-frequency terms a text has, hashed under random lexicons.

Terms in too few or too many documents say little about what a text is about and
are left out. Of the rest, each slot of a fingerprint knows a random part of the
lexicon: it sorts the distinct terms of the text that it knows and hashes them.
An edit changes only slots that know an edited term. Lexicon parts come in SCALES
sizes, each half of the one before, so that texts of any length have slots that
know about one of their terms.

Some texts have few terms of the lexicon: those in a rare language, or of a large
group of near copies, which makes their terms common. Their fingerprints have a
second part over all their terms, and two such texts are compared by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofleet.llm.bits import bit_table, may_hold
from geofleet.llm.language_model import count_keys
from geofleet.llm.texts import text_function

# Share of documents that have a term. At least one in a thousand keeps the lexicon at most
# a thousand times as large as a document's mean number of distinct terms, however many documents there are.
LEAST_SHARE = 0.001
MOST_SHARE = 0.2
SCALES = 11
SLOTS = 6
DIGITS = 4  # hexadecimal digits per slot
EMPTY = "0" * DIGITS
PART = SCALES * SLOTS * DIGITS
# A text with a smaller share of its terms in the lexicon has the second part. Half leaves room
# for an edit that brings in other terms: the edited text still has the part, like the first one.
LEAST_KNOWN = 0.5
FLUSH = 2_000_000


def terms(text: str) -> np.ndarray:
    """Sorted hashes of the distinct lower-cased words."""
    words = set(text.lower().split())
    return np.sort(np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words)))


def _count_terms(texts: DataFrame) -> DataFrame:
    """(term, docs): how many of the texts have each term, in parts still to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = count_keys(np.concatenate(held).view(np.int64))
            return pa.record_batch({"term": pa.array(keys), "docs": pa.array(counts)})

        for batch in batches:
            for text in batch.column(0):
                held.append(terms(text.as_py() or ""))
                size += len(held[-1])
                if size >= FLUSH:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return texts.mapInArrow(count, "term long, docs long")


def choose_lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Sorted hashes of the terms within the band of document frequencies. Copies of a text count once.

    A bit table of the hashes of repeated texts tells which texts may have copies.
    Only those are shuffled to be counted once; all others are counted where they are.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("hash"))
    copies = hashed.groupBy("hash").count()
    total = copies.count()
    table = bit_table(copies.where("count > 1"), F.col("hash"))
    repeated = F.arrow_udf(lambda hashes: pa.array(may_hold(table, hashes.to_numpy(zero_copy_only=False).view(np.uint64))), "boolean")
    marked = hashed.select("text", repeated("hash").alias("repeated"))
    parts = _count_terms(marked.where(~F.col("repeated")).select("text")).union(
        _count_terms(marked.where("repeated").select("text").distinct())
    )
    counted = parts.groupBy("term").agg(F.sum("docs").alias("docs"))
    # Two documents at least: what a single one has tells nothing about likeness.
    band = counted.where((F.col("docs") >= max(2, least * total)) & (F.col("docs") <= max(2, most * total)))
    return np.sort(band.select("term").toArrow()["term"].to_numpy().view(np.uint64))


# A term is known at a scale if its draw is below the scale's limit.
LIMITS = np.array([(1 << 64 - scale) - 1 for scale in range(SCALES)], np.uint64)


def hash_slots(found: np.ndarray) -> str:
    """For each scale and slot, the hash of those of the terms that it knows, in the order of their draws."""
    if not len(found):
        return EMPTY * SLOTS * SCALES
    slots = []
    for slot in range(SLOTS):
        draw = (found ^ np.uint64(slot + 1)) * np.uint64(0x9E3779B97F4A7C15)
        draw = np.sort((draw ^ (draw >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
        known, size = draw.tobytes(), draw.itemsize
        for count in np.searchsorted(draw, LIMITS, "right").tolist():
            slots.append(xxhash.xxh3_64_hexdigest(known[: count * size])[:DIGITS] if count else EMPTY)
    return "".join(slots[slot * SCALES + scale] for scale in range(SCALES) for slot in range(SLOTS))


class Lexicons:
    """Which slots know which term: a term's hash decides, so every worker draws the same parts."""

    def __init__(self, lexicon: np.ndarray) -> None:
        self.lexicon = lexicon

    def fingerprint(self, text: str) -> str:
        """SCALES x SLOTS hashes as text; as many again over all terms if few are in the lexicon."""
        found = terms(text)
        if len(self.lexicon):
            at = np.minimum(np.searchsorted(self.lexicon, found), len(self.lexicon) - 1)
            known = found[self.lexicon[at] == found]
        else:
            known = found[:0]
        return hash_slots(known) + (hash_slots(found) if len(known) < LEAST_KNOWN * len(found) else "")


def term_fingerprint(text: Column, lexicon: np.ndarray) -> Column:
    """Fingerprint of each text; null is an empty text."""
    lexicons = Lexicons(lexicon)
    return text_function(lambda texts: pa.array([lexicons.fingerprint(t) for t in texts], pa.string()), "string")(text)


def likeness(one: str, other: str) -> float:
    """Share of equal slots (0 to 1), at the two finest scales where most slots of the texts know a term."""
    if one == other:
        return 1.0
    if min(len(one), len(other)) > PART:
        one, other = one[PART:], other[PART:]
    width = SLOTS * DIGITS
    equal = known = used = 0
    for start in range((SCALES - 1) * width, -1, -width):
        pairs = [(one[i : i + DIGITS], other[i : i + DIGITS]) for i in range(start, start + width, DIGITS)]
        pairs = [(a, b) for a, b in pairs if (a, b) != (EMPTY, EMPTY)]
        if 2 * len(pairs) >= SLOTS:
            equal, known, used = equal + sum(a == b for a, b in pairs), known + len(pairs), used + 1
        if used == 2:
            break
    return equal / known if known else 0.0


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Likeness of two columns of fingerprints; 0 where one is null."""

    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist())
        return pa.array([0.0 if a is None or b is None else likeness(a, b) for a, b in pairs], pa.float64())

    return F.arrow_udf(compare, "double")(one, other)
