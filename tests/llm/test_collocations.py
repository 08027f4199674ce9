"""Collocations and phrase counts against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geofleet.llm import collocations
from geofleet.llm.bits import bit_table, may_hold

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def plain_counts(rows):
    counts = Counter()
    for _, lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang, tuple(words[i : i + size])] += 1
    return counts


def plain_collocations(rows, least, most):
    counts = plain_counts(rows)
    total = Counter()
    for (lang, phrase), n in counts.items():
        total[lang] += n * (len(phrase) == 1)
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    dropped = {
        (lang, p[i : i + size])
        for (lang, p), n in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
        if 100 * n >= 80 * counts[lang, p[i : i + size]]
    }
    found = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in dropped:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return {
        (lang, rank, p.decode(), -a, l, r, total[lang], -score)
        for lang, best in found.items() for rank, (score, a, p, l, r) in enumerate(sorted(best)[:most], 1)
    }


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = ["ta", "ri", "Mo", "né", "É", "su\x0blo", "a\x00b", " x", "ß", "*"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ", ", "\n", "!?", ";", ":", "\r\n"]
    texts = ["".join(w + pick.choice(ends) for w in pick.choices(words, range(10, 0, -1), k=pick.randrange(0, 60))) for _ in range(300)]
    texts += ["new york city hall is here"] * 40 + ["york city"] * 5 + [None, "", ". ,", "one"] + ["la " * 5000, ("Ta ri mo. " * 3000)]
    return [(i, pick.choice([None, "und", "en", "de", ""]), t, "own", i) for i, t in enumerate(texts)]


def test_collocations_equal_plain_counting(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {tuple(r) for r in collocations.mine_collocations(docs).collect()}
    assert got == plain_collocations(rows, 30, 2000) and len(got) > 10
    few = {tuple(r) for r in collocations.mine_collocations(docs, 4, 7).collect()}
    assert few == plain_collocations(rows, 4, 7) and len(few) == 28


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_counts_survive_bursts_and_spills(spark, rows, size):
    # Small tables: they burst and are spilled many times.
    trie, numbers = collocations.PhraseTrie(size, 5), np.random.default_rng(1).integers(1, 9, (3000, size))
    got = Counter()
    for step, part in enumerate(np.array_split(numbers, 60)):
        trie.add(list(part.T))
        if step % 7 == 0 or step == 59:
            places, counts = trie.spill()
            for *p, n in zip(*(c.tolist() for c in places), counts.tolist()):
                got[tuple(p)] += n
    assert got == Counter(map(tuple, numbers.tolist())) and trie.entries() == 0
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    counted = collocations.count_phrases(docs, (size,), burst=10, most=100)
    want = {(lang, " ".join(p)): n for (lang, p), n in plain_counts(rows).items() if len(p) == size}
    assert {(r.lang, r.phrase): r.n for r in counted.collect()} == want


def test_phrases_of_known_pairs(spark, rows):
    docs, numbers = spark.createDataFrame(rows, SCHEMA).repartition(3), collocations.WordNumbers()
    ids = numbers.number("en", b"ta ri ri mo mo ta")
    marks = collocations.phrase_marks(numbers, [ids[::2], ids[1::2]])
    known = collocations.PhraseFilter(2, bit_table(spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "m long"), F.col("m")), marks[:2])
    pairs = {("ta", "ri"), ("ri", "mo"), ("mo", "ta")}
    want = {(lang, " ".join(p)): n for (lang, p), n in plain_counts(rows).items() if len(p) > 1 and set(zip(p, p[1:])) <= pairs}
    assert {(r.lang, r.phrase): r.n for r in collocations.count_phrases(docs, (2, 3, 4), (known,)).collect()} == want

    # Of the triples only one is known, so no phrase of four words is left.
    marks = collocations.phrase_marks(numbers, [ids[:1], ids[1:2], ids[3:4]])
    triple = collocations.PhraseFilter(3, bit_table(spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "m long"), F.col("m")))
    want = {(lang, p): n for (lang, p), n in want.items() if p.count(" ") == 1 or p == "ta ri mo"}
    assert {(r.lang, r.phrase): r.n for r in collocations.count_phrases(docs, (2, 3, 4), (known, triple)).collect()} == want


def test_bit_table_holds_every_hash_and_few_others(spark):
    rows = spark.range(500).select(F.xxhash64("id").alias("hash"))
    table, others = bit_table(rows, F.col("hash"), 16), spark.range(500, 5000).select(F.xxhash64("id").alias("hash"))
    hashes = lambda df: df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert may_hold(table, hashes(rows)).all() and may_hold(table, hashes(others)).mean() < 0.02


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
