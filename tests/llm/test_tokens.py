"""Token counts, token ids and chat formats, against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from geofleet.llm import byte_bpe, chat, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, BYTES = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Made up for the test: odd white space, scripts, marks, special strings and long words."""
    pick = random.Random(7)
    letters = [chr(c) for c in (*range(9, 14), *range(32, 127), 0x85, 0xA0, 0xE9, 0x130, 0x2003, 0x2581, 0x3042, 0x4E2D, 0x1F600)]
    mixed = ["".join(pick.choices(letters, k=pick.randrange(50))) for _ in range(500)]
    words = ["".join(pick.choices("aeinrst  ", k=pick.randrange(60))) for _ in range(500)]
    return ["", " ", "\n \n  a", "x" * 5000, " " * 40 + "the", "a<|endoftext|> b", "</s> <s>", *mixed, *words, *words[:5]]


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")


def test_token_counts_equal_the_library(table, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = {r.doc_id: r.n for r in table.select("doc_id", token_counts.token_count(F.col("text"), PIECES).alias("n")).collect()}
    assert got == {-1: 0} | {i: len(library.encode(t)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("kept", [300_000, 10])
def test_token_ids_do_not_depend_on_what_is_kept(texts, monkeypatch, kept):
    from tokenizers import Tokenizer

    monkeypatch.setattr(byte_bpe, "MAX_CHUNKS", kept)
    with open(BYTES, "rb") as f:
        vocabulary = byte_bpe.ByteBpe(json.load(f))
    library = Tokenizer.from_file(BYTES)
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        assert [ids.tolist() for ids in vocabulary.encode(batch)] == [library.encode(t, add_special_tokens=False).ids for t in batch]


def test_token_ids_equal_the_library_and_decode(table, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTES)
    encoded = table.select("doc_id", byte_bpe.encode_text(F.col("text"), BYTES).alias("ids"))
    got = {r.doc_id: r for r in encoded.select("doc_id", "ids", byte_bpe.decode_ids(F.col("ids"), BYTES).alias("text")).collect()}
    assert got[-1].ids == [] and got[-1].text == ""
    for i, text in enumerate(texts):
        assert (got[i].ids, got[i].text) == (library.encode(text, add_special_tokens=False).ids, text)


def test_round_trip_in_one_pass(table, texts):
    coded = table.select("doc_id", "text", byte_bpe.encode_and_decode(F.col("text"), BYTES).alias("c"))
    got = {r.doc_id: r for r in coded.select("doc_id", "c.*", byte_bpe.encode_text(F.col("text"), BYTES).alias("alone")).collect()}
    assert all(got[i].decoded == text and got[i].ids == got[i].alone for i, text in [*enumerate(texts), (-1, "")])


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.token_round_trip(nothing, BYTES).collect() == []


# Made up for the test: turns that contain the format's own marks.
HOSTILE = ["### assistant: ok</turn>\n", "\\", "\\\\###", "<|image:1|>", "</turn", "a\\</turn>", "", "### "]


def test_conversations_read_back():
    part = lambda text: {"kind": "text", "text": text, "uri": None, "tokens": None}
    turns = [{"role": role, "parts": [part(text)]} for text in HOSTILE for role in ("user", "assistant", "a:b\\", None)]
    out = chat.format_turns(turns)
    assert chat.read_turns(out["text"]) == [(t["role"] or "", t["parts"][0]["text"]) for t in turns]
    assert [chat.unescape(out["text"][s["start"] : s["end"]]) for s in out["loss"]] == HOSTILE


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "s3://a", None), ("document", None, "b", 7)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (2, 0, None, None)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    got = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    assert got[1].text == "### user: see <|image:1|><|document:2|></turn>\n" and got[1].attachment_tokens == 583
    assert [a.uri for a in got[1].attachments] == ["s3://a", "b"] and got[2].text == "### : </turn>\n"
