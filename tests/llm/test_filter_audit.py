"""The filter audit against a version that applies the filters one after the other."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from geofleet.llm.filter_audit import audit_filters, shapley_coefficients

DOCS = "doc_id long, text string, lang string, digest string"
LABELS = "doc_id long, quality int, toxic int, part string"


def failures(rows):
    """The letters of the filters that each document fails."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        smaller = [i for i, other, *_ in rows if i is not None and doc_id is not None and i < doc_id and (other or "") == text]
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(smaller),
        }
        found.append({f for f, yes in failed.items() if yes})
    return found


def plain_audit(rows, labels):
    failed = failures(rows)
    good = {i for i, q, t, _ in labels if q == 1}
    toxic = {i for i, q, t, _ in labels if t == 1}
    want = {}
    for part in {r[2] or "" for r in rows}:
        members = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                total[letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in members) - len(gone), sum(f == {letter} for _, f in members),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    return want


def test_audit_equals_filters_applied_in_turn(spark):
    many = " ".join(f"w{i}" for i in range(200))
    texts = [
        many, many, many, "same " * 300, "ABC def", "a $ sign", many + " #", None, "", "", "word\x0bword", "É" * 40 + "A", many.upper(),
        " ".join(f"v{i}" for i in range(20_000)), "x " * 199, "x " * 200 + "&", many.replace(" ", " "), "  A",
    ]
    rows = [(i, t, [None, "", "en", "de"][i % 4], "own") for i, t in enumerate(texts)] + [(None, many, "en", None), (2, many, "en", "own")]
    rows += [(100 + i, "copy", "en", "own") for i in range(50)]
    labels = [(i, i % 2, i % 3 == 0, "own") for i in range(0, 120)] + [(4, None, None, None), (None, 1, 1, None)]
    labels = [(i, q, None if t is None else int(t), p) for i, q, t, p in labels]
    found = audit_filters(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in found.collect()}
    assert got == plain_audit(rows, labels)


def test_empty_tables(spark):
    none, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(none, labels).count() == 0
    assert audit_filters(spark.createDataFrame([(1, "a", "en", "")], DOCS), labels).count() == 600


@pytest.mark.parametrize("size", [2, 3, 5])
def test_coefficients_give_the_mean_over_all_orders(size):
    removed = [(c * 7919) % 101 if c else 0 for c in range(1 << size)]  # any numbers
    want = [0] * size
    for order in permutations(range(size)):
        mask = 0
        for i in order:
            want[i] += removed[mask | 1 << i] - removed[mask]
            mask |= 1 << i
    assert [sum(t * r for t, r in zip(row, removed)) for row in shapley_coefficients(size)] == want
