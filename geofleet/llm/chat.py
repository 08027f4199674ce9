"""Chat conversations as training text, from typed content parts.

A turn is a list of parts: text, image, audio or document. A visitor turns each
part into text in order; an attachment becomes a numbered placeholder, its
reference is recorded, and the tokens it will expand to are added up. Control
strings inside texts are escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "### ", "</turn>\n"
TRAINED_ROLE = "assistant"
# Tokens an attachment expands to if its part doesn't say.
DEFAULT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
# What has a meaning in the format: the escape character, turn marks and placeholders.
CONTROL = re.compile(r"\\|###|</turn>|<\|")
ROLE_CONTROL = re.compile(r"[\\:<#]")
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)

PARTS = "array<struct<kind: string, text: string, uri: string, tokens: long>>"
RESULT = (
    "struct<text: string, loss: array<struct<start: long, end: long>>, "
    "attachments: array<struct<number: int, kind: string, uri: string>>, attachment_tokens: long>"
)
RESULT_TYPE = pa.struct([
    ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("uri", pa.string())]))),
    ("attachment_tokens", pa.int64()),
])


def escape(text: str, control: re.Pattern = CONTROL) -> str:
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one conversation."""

    attachments: list[dict] = field(default_factory=list)
    tokens: int = 0

    def visit(self, part: dict) -> str:
        visit = getattr(self, f"visit_{part['kind'] or 'text'}", None)
        if visit is None:
            raise ValueError(f"unknown kind of content part: {part['kind']}")
        return visit(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def _attach(self, part: dict) -> str:
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "kind": part["kind"], "uri": part["uri"]})
        self.tokens += DEFAULT_TOKENS[part["kind"]] if part["tokens"] is None else part["tokens"]
        return f"<|{part['kind']}:{number}|>"

    visit_image = visit_audio = visit_document = _attach


def format_turns(turns: list[dict]) -> dict:
    """One conversation as text, with the spans (code points) of what the assistant says."""
    visitor, pieces, loss, at = PartVisitor(), [], [], 0
    for turn in turns:
        head = f"{BEGIN}{escape(turn['role'] or '', ROLE_CONTROL)}: "
        said = "".join(map(visitor.visit, turn["parts"] or []))
        if turn["role"] == TRAINED_ROLE:
            loss.append({"start": at + len(head), "end": at + len(head) + len(said)})
        pieces += [head, said, END]
        at += len(head) + len(said) + len(END)
    return {"text": "".join(pieces), "loss": loss, "attachments": visitor.attachments, "attachment_tokens": visitor.tokens}


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation; placeholders stay as they are."""
    turns, at = [], 0
    while at < len(text):
        turn = TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_conversation(turns: Column) -> Column:
    """Format lists of turns (role, parts)."""

    def format_batch(batch: pa.Array) -> pa.Array:
        return pa.array([format_turns(t.as_py() or []) for t in batch], RESULT_TYPE)

    return F.arrow_udf(format_batch, RESULT)(turns)


def text_part(text: Column) -> Column:
    """A turn's text as its only part."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.cast("string").alias("uri"), nothing.cast("long").alias("tokens"))
    return F.array(part).cast(PARTS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, text, loss, attachments, attachment_tokens) per conversation, from rows (conv_id, turn, role, parts).

    Turns are in the order of ``turn``; rows with the same number all stay, in the
    order of role and parts. Null roles and texts are empty.
    """
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    said = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["parts"].alias("parts")))
    return listed.select("conv_id", format_conversation(said).alias("f")).select("conv_id", "f.*")
