"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most 4 bits agree in at least 4 of
their 8 bytes, at the same positions. Postings hold the fingerprints by position
and value of three bytes: any four positions contain one of 20 position triples,
so no pair is missed, while a posting stays 65,536 times shorter than one of a
single byte. The shared bytes of each pair met there are tallied, pairs below
four are dropped, and the others are verified by their bit distance.

Only groups are asked for, so near copies need not be written out as pairs. A
posting of more than SPARSE fingerprints goes to one call that compares them and
returns just the links that hold each group in it together. A posting of more than
DENSE is not compared at all: two fingerprints are at most 4 bits apart exactly if
some value is at most 2 bits away from both, so each is linked to the smallest
fingerprint around every such value, a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geofleet.llm.components import connected_components
from geofleet.llm.storage import stored
from geofleet.llm.texts import text_function
from geofleet.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SPARSE = 16
DENSE = 20_000
BYTES = range(8)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash, as a signed integer: a bit is set if over half of the shingle hashes have it.

    Words are split at ASCII white space, A-Z lower-cased; a shorter text is one
    shingle, a text without words has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(first, last)], ">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint (long) of each text; null is handled as an empty text."""
    return text_function(lambda texts: pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64()), "long")(text)


def byte_triples() -> list[tuple[int, ...]]:
    """20 position triples of which every four of the eight positions contain one: with the
    positions dealt into three groups, the triples inside a group and those with two
    positions in a group and one in the next."""
    groups = [[p for p in BYTES if p % 3 == g] for g in range(3)]
    inside = [t for g in groups for t in combinations(g, 3)]
    across = [(*pair, one) for g in range(3) for pair in combinations(groups[g], 2) for one in groups[(g + 1) % 3]]
    return inside + across


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs of distinct fingerprints at most ``max_bits`` (up to 4) apart."""
    if not 0 <= max_bits <= 4:
        raise ValueError("postings of shared bytes find pairs of up to 4 differing bits")
    value = F.col("fingerprint")
    keys = [
        sum((F.shiftleft(_byte(value, p), 8 * i) for i, p in enumerate(triple)), F.lit(n << 24).cast("long"))
        for n, triple in enumerate(byte_triples())
    ]
    postings = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))
    sizes = postings.groupBy("posting").count().where("count > 1")
    shared = stored(postings.join(sizes, "posting"))
    sparse = shared.where(F.col("count") <= SPARSE)
    left = sparse.select("posting", F.col("fingerprint").alias("a"))
    right = sparse.select("posting", F.col("fingerprint").alias("b"))
    tally = sum((_byte(F.col("a"), p) == _byte(F.col("b"), p)).cast("int") for p in BYTES)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, "posting").where("a < b").where(tally >= 8 - max_bits).where(apart <= max_bits)
    crowd = shared.where(F.col("count") > DENSE).select("fingerprint").distinct()

    def hold_together(posting: pa.Table) -> pa.Table:
        return pa.table(spanning_links(np.sort(posting["fingerprint"].to_numpy()), max_bits))

    middle = shared.where(F.col("count").between(SPARSE + 1, DENSE)).select("posting", "fingerprint")
    held = middle.groupBy("posting").applyInArrow(hold_together, "a long, b long")
    return pairs.select("a", "b").union(held).union(_links_of_crowd(crowd, max_bits))


def spanning_links(values: np.ndarray, max_bits: int) -> dict[str, np.ndarray]:
    """Links (a, b) between values at most ``max_bits`` apart, as few as hold each group together."""
    rest, links = values, []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        for value in reached:  # grows while it is read
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= max_bits
            links += [(value, other) for other in rest[near]]
            reached.extend(rest[near])
            rest = rest[~near]
            if not len(rest):
                break
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return {"a": pairs[:, 0], "b": pairs[:, 1]}


def _links_of_crowd(crowd: DataFrame, max_bits: int) -> DataFrame:
    # Values up to max_bits // 2 away from one side and the rest away from the other.
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = [sum(1 << b for b in bits) for k in range(far + 1) for bits in combinations(range(64), k)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    around = crowd.select("fingerprint", F.explode(F.lit(signed).cast("array<bigint>")).alias("mask"))
    values = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), F.bit_count("mask").alias("away"))
    # The smallest fingerprint within `near` bits of a value is at most max_bits from all within `far`.
    hub = F.min(F.when(F.col("away") <= near, F.col("fingerprint"))).over(Window.partitionBy("value"))
    linked = values.select(hub.alias("a"), F.col("fingerprint").alias("b")).where("a <> b")
    return linked.distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Null and empty
    texts share fingerprint 0 and are linked like others.
    """
    marked = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = similar_fingerprints(distinct.select("fingerprint"), max_bits)
    # Name each fingerprint by its first document, so that a component's smallest node is its smallest doc_id.
    named = links.join(distinct.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a")), "a").join(
        distinct.select(F.col("fingerprint").alias("b"), F.col("first").alias("first_b")), "b"
    )
    groups = connected_components(named.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    joined = distinct.join(groups, distinct["first"] == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(joined, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
