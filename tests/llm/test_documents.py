"""Filters and fingerprints of documents, against brute-force versions on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from geofleet.llm import decontaminate, language_model, quality, secrets, simhash, term_fingerprints, toxicity

SCHEMA = "doc_id long, text string, lang string, blob_id string"


def prose(pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choices(["ta", "ri", "mo", "ne", "su", "lo"], k=pick.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, nulls and empty texts, and a column named like one of the library's."""
    pick = random.Random(3)
    texts = [prose(pick, pick.randrange(1, 200)) for _ in range(150)]
    near = [t[: len(t) - 3] + "end" for t in texts[:40]]
    return [(i, t, "xx", "own") for i, t in enumerate([*texts, *near, *texts[:20], None, "", None])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("sparse,dense", [(16, 20_000), (1, 20_000), (1, 3)])
def test_near_duplicate_groups(docs, rows, monkeypatch, sparse, dense):
    monkeypatch.setattr(simhash, "SPARSE", sparse)
    monkeypatch.setattr(simhash, "DENSE", dense)
    marks = {i: simhash.fingerprint(t or "") & (2**64 - 1) for i, t, *_ in rows}
    group = {i: i for i in marks}
    for a, b in combinations(sorted(marks), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == group


def test_one_row_of_each_group_stays_with_missing_and_repeated_ids(spark):
    pick = random.Random(9)
    a, b, c, d = (prose(pick, 100) for _ in range(4))
    rows = [(2, a), (1, a), (1, a), (None, a), (None, b), (None, b), (None, c), (1, d)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert kept.columns == table.columns and Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (None, c), (1, d)])


def test_columns_named_like_those_in_use_keep_their_values(spark, tmp_path):
    # The credential is made up for the test.
    names = ["row", "doc", "spans", "blob_id", "component_id", "__row", "__spans"]
    texts = ["token = abcdefghijkl0123 end", "token = abcdefghijkl0123 end", "nothing to hide here", None]
    table = spark.createDataFrame([(i, t, *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)], f"doc_id long, text string, {' string, '.join(names)} string")
    masked = secrets.mask_secrets(table, str(tmp_path / "ledger"))
    assert masked.columns == table.columns
    found = sorted(map(tuple, masked.collect()))
    assert [r[1] for r in found] == ["[assign] end", "[assign] end", *texts[2:]]
    assert [r[2:] for r in found] == [tuple(f"{n} {i}" for n in names) for i in range(4)]
    kept = sorted(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()))
    assert kept == [tuple(r) for r in sorted(table.where("doc_id != 1").collect())]


def test_language_model_equals_plain_counts(docs, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "BIGRAM_SHARD", 9000)
    monkeypatch.setattr(language_model, "WORD_SHARD", 20000)
    model = language_model.train_bigram_model(docs, str(tmp_path / "model"))
    tokens = [[*(t or "").lower().split(), None] for _, t, *_ in rows]
    words, pairs = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip([None, *t], t))
    before = Counter(w for _, w in pairs)
    cut, cut_1 = (language_model.discounts(*(sum(v == k for v in c.values()) for k in (1, 2, 3, 4))) for c in (pairs, before))
    left = sum(cut_1[min(v, 3)] for v in before.values()) / len(pairs)

    def probability(first, word):
        alone = max(before[word] - cut_1[min(before[word], 3)], 0) / len(pairs) + left / (len(words) + 1)
        if not words[first]:
            return alone
        mass = sum(cut[min(n, 3)] for (a, _), n in pairs.items() if a == first)
        return (max(pairs[first, word] - cut[min(pairs[first, word], 3)], 0) + mass * alone) / words[first]

    assert sum(probability("ta", w) for w in words) + probability("ta", "unseen") == pytest.approx(1)
    for text in ("", "ta ri unseen mone ta", "Ta  RI"):
        said = [*text.lower().split(), None]
        got = model.score([text]).to_pylist()[0]
        assert got["score"] == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip([None, *said], said)))
        assert got["n_tokens"] == len(said)


def test_leaks_equal_plain_search_and_are_cut(spark, docs, rows, monkeypatch):
    passages = [rows[5][1], "short one", " ".join(rows[9][1].split()[:12]), None, rows[5][1]]
    # The second one has no id.
    items = spark.createDataFrame([(i if i != 1 else None, t) for i, t in enumerate(passages)], "item_id int, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)  # several blocks
    extra = spark.createDataFrame([(1000, f"A {passages[2]}. And a SHORT, one! more " + "word " * 40, "xx", "own")], SCHEMA)
    both = docs.union(extra)
    windows = set()
    for text in passages:
        words = decontaminate.split_words(text or "")
        windows |= {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9)) if words}
    want = {}
    for r in both.collect():
        words, hit = decontaminate.split_words(r.text or ""), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
        want[r.doc_id] = len(hit)
    found = both.select("doc_id", decontaminate.leaks(both.text, items).alias("leak"))
    got = {r.doc_id: r.n for r in found.select("doc_id", decontaminate.leaked_words(found.leak.spans).alias("n")).collect()}
    assert got == want and want[1000] == 14
    assert found.where("doc_id = 1000").first().leak["items"] == ["2"]
    clean = {r.doc_id: r for r in decontaminate.remove_leaks(both, items).collect()}
    assert clean[1000].text.startswith("A . And a ! more") and 5 not in clean and clean[0].blob_id == "own"


def test_leaks_of_an_item_that_repeats_one_word():
    automaton = decontaminate.ItemAutomaton((("1", "start " + "la " * 3000),), 10)
    assert automaton.match(decontaminate.split_words("start " + "la " * 2000)) == ([(0, 2000)], {"1"})


# Made up for the test: none of these credentials exists.
FAKE = "é password = abcdefghijkl and AKIA" + "A1" * 8 + " TOKEN:short deadbeefdeadbeef00 x"


def test_secrets_are_found_once_and_masked(spark, tmp_path):
    files = spark.createDataFrame([(1, FAKE), (2, FAKE), (3, None), (4, "clean")], "path long, content string")
    ledger = str(tmp_path / "ledger")
    found = {r.path: [FAKE[s.start : s.end] for s in r.spans] for r in secrets.find_secrets(files, ledger).collect()}
    assert found == {1: ["password = abcdefghijkl", "AKIA" + "A1" * 8, "deadbeefdeadbeef00"], 2: found[1], 3: [], 4: []}
    secrets.find_secrets(files, ledger)
    assert secrets.read_ledger(spark, ledger).count() == 3  # nothing was scanned again
    masked = secrets.mask_secrets(files.toDF("doc_id", "text"), ledger)
    assert {r.doc_id: r.text for r in masked.collect()}[2] == "é [assign] and [access] TOKEN:short [hex] x"


# Made up for the test: random letters, not a key.
KEY_LINES = ["".join(random.Random(n).choices("ABCDwxyz0189+/", k=64 if n < 400 else 21)) for n in range(401)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", '\\n" +\n  "'])
@pytest.mark.parametrize("headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF00FF", ""]])
@pytest.mark.parametrize("ended", [True, False])
def test_private_keys_are_masked_whole(spark, line_end, headers, ended):
    key = ["-----BEGIN RSA PRIVATE KEY-----", *headers, *KEY_LINES, *(["-----END RSA PRIVATE KEY-----"] if ended else [])]
    texts = [f"see {line_end.join(key)}{after}" for after in ("", "\nThis text stays.")]
    hyphens = " well-known" * 50_000
    texts.append(f"The line -----BEGIN PRIVATE KEY----- starts a key.{hyphens}")
    table = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    masked = [r[0] for r in table.select(secrets.mask_text(table.text, secrets.secret_spans(table.text))).collect()]
    assert masked == ["see [private_key]", "see [private_key]\nThis text stays.", f"The line [private_key] starts a key.{hyphens}"]


def test_quality_tells_noise_from_trusted_text(spark):
    pick = random.Random(5)
    texts = [prose(pick, 80) for _ in range(300)]
    noise = ["#$% QX!! zzq&& " * 20 for _ in range(30)]
    table = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*texts, *noise, "", None])], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    kept = {r[0] for r in quality.rate_documents(table, quality.train_quality_model(table, labels)).where("accepted").select("doc.doc_id").collect()}
    assert len(kept & set(range(300))) > 290 and not kept & set(range(300, 330)) and {330, 331} <= kept
    assert quality.rate_documents(table, quality.train_quality_model(table, labels.limit(0))).where("accepted").count() == 332


def test_quality_threshold_of_a_rare_language_comes_from_all_its_trusted_texts(spark):
    pick = random.Random(7)
    table = [(i, prose(pick, 30), "yy" if i % 6 == 0 else "xx") for i in range(600)]
    labels = spark.createDataFrame([(i, 1) for i in range(600)], "doc_id long, quality int")
    model = quality.train_quality_model(spark.createDataFrame(table, "doc_id long, text string, lang string"), labels)
    counted = lambda texts: quality.CharacterModel(*quality.count_keys(quality.four_grams(texts)[0]))
    texts = [t for _, t, _ in table]
    assert model.characters.surprise(texts)[0] == pytest.approx(counted(texts).surprise(texts)[0])
    second = {r[0] for r in labels.where(quality.second_half(labels.doc_id)).collect()}
    assert 200 < len(second) < 400 and set(model.thresholds) == {"xx", "yy"}
    others = [counted([t for i, t, _ in table if (i in second) != half]) for half in (False, True)]
    for language, threshold in model.thresholds.items():
        found = [others[i in second].surprise([t]) for i, t, lang in table if lang == language]
        nats, sizes = (np.concatenate(part) for part in zip(*found))
        means = (nats + quality.TYPICAL_CHARACTERS * model.typical) / (sizes + quality.TYPICAL_CHARACTERS)
        assert threshold == pytest.approx(np.quantile(means, quality.QUANTILE) + quality.SLACK, abs=1e-4)


def test_quality_tells_emoji_from_letters():
    keys = lambda text: set(quality.four_grams([text])[0].tolist())
    assert not keys("\U0001f600") & keys("\uf600") and len(keys("a\U0001f600\U0001f601b")) == 4


def test_bigram_counts_beyond_32_bits(tmp_path):
    folder, key = str(tmp_path), np.array([1 << 32 | 2, 5 << 32 | 6])
    for name, values in (("bigrams", key), ("bigram-counts", np.array([7, 8], np.uint32)), ("bigram-high-counts", np.array([3, 0], np.uint32))):
        language_model.save_array(folder, f"{name}-0", values)
    model = language_model.BigramModel(folder, (9,), 1, 1)
    assert model.count_bigrams(np.array([1, 5, 1]), np.array([2, 6, 3]), np.zeros(3, np.int64)).tolist() == [(3 << 32) + 7, 8, 0]


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(6)
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [prose(pick, 60) + (" grobian " if t else " ") + prose(pick, 9) for t in toxic]  # a made-up insult
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(250)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(table, labels)
    assert np.mean([(model.score(t) >= 0.7) == k for t, k in zip(texts[250:], toxic[250:])]) > 0.97
    assert toxicity.train_toxicity_model(table, labels.limit(0)).score("any") == 0.5


def test_term_fingerprints_follow_likeness(docs, rows):
    marks = term_fingerprints.Lexicons(term_fingerprints.choose_lexicon(docs, 0.01, 0.5))
    long = [t for _, t, *_ in rows[:150] if len(t.split()) > 60]
    edited = [marks.fingerprint(t[: len(t) * 9 // 10]) for t in long]
    same = [term_fingerprints.likeness(marks.fingerprint(t), e) for t, e in zip(long, edited)]
    other = [term_fingerprints.likeness(marks.fingerprint(t), e) for t, e in zip(long, edited[1:])]
    assert np.mean(same) > 2 * np.mean(other) and marks.fingerprint("") == marks.fingerprint("")


@pytest.mark.parametrize("kind", ["copies", "near copies", "rare words"])
def test_term_fingerprints_of_texts_outside_the_usual_band(spark, kind):
    pick = random.Random(8)
    common, own = ([f"{letter}{i}" for i in range(2000)] for letter in "ab")
    others = [pick.sample(common, 60) for _ in range(200)]
    texts = [own[i : i + 60] for i in range(0, 1200, 60)] if kind == "rare words" else [pick.sample(own, 60)] * 100
    if kind == "near copies":
        texts = [[*t[:-1], f"end{i}"] for i, t in enumerate(texts)]
    table = spark.createDataFrame([(" ".join(t),) for t in [*others, *texts]], "text string")
    marks = term_fingerprints.Lexicons(term_fingerprints.choose_lexicon(table))
    mark = lambda words: marks.fingerprint(" ".join(words))
    edited = [term_fingerprints.likeness(mark(t), mark(t[:45] + o[45:])) for t, o in zip(texts, others)]
    other = [term_fingerprints.likeness(mark(t), mark(o)) for t, o in zip(texts, others)]
    assert np.mean(edited) > 0.3 and np.mean(other) < 0.1


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert decontaminate.remove_leaks(none, items).count() == 0
    assert secrets.find_secrets(none.selectExpr("doc_id AS path", "text AS content"), str(tmp_path / "l")).count() == 0
    assert language_model.train_bigram_model(none, str(tmp_path / "m")).score(["a b"]).to_pylist()[0]["n_known"] == 0
    assert len(term_fingerprints.choose_lexicon(none)) == 0
