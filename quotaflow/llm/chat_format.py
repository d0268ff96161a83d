"""Chat records of different layouts, formatted by one template.

The paths of a record's fields, hashed, tell its layout; a table of layouts says
where each keeps its turns, roles and texts. Every turn becomes a segment of the
template, and a conversation is its segments one after the other. Characters that
could begin a control string are escaped inside texts, so that only the template
marks turns, and can be read back exactly. The loss covers what the assistant says.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.common import schema_of, with_columns

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"
ROLES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields that hold a plain value; list items share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


# Field paths, then the list of turns (None: the record itself) and for each turn
# in it the role's field or the role itself (after "="), and the text's fields.
LAYOUTS = {
    fingerprint({".role", ".text"}): (None, [("role", ("text",))]),
    fingerprint({".role", ".content"}): (None, [("role", ("content",))]),
    fingerprint({".messages[].role", ".messages[].content"}): ("messages", [("role", ("content",))]),
    fingerprint({".conversations[].from", ".conversations[].value"}): ("conversations", [("from", ("value",))]),
    fingerprint({".prompt", ".completion"}): (None, [("=user", ("prompt",)), ("=assistant", ("completion",))]),
    fingerprint({".prompt", ".response"}): (None, [("=user", ("prompt",)), ("=assistant", ("response",))]),
    fingerprint({".instruction", ".output"}): (None, [("=user", ("instruction",)), ("=assistant", ("output",))]),
    fingerprint({".instruction", ".input", ".output"}): (None, [("=user", ("instruction", "input")), ("=assistant", ("output",))]),
}


def turns_of(record: str) -> list[tuple[str, str]]:
    """Role and text of the turns of a JSON record. An unknown layout is an error
    that names its fields; a record with an empty list of turns has none."""
    value = json.loads(record)
    if value in ({"messages": []}, {"conversations": []}):
        return []
    paths = field_paths(value)
    layout = LAYOUTS.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no layout for a record with the fields {', '.join(sorted(paths))}")
    where, parts = layout
    turns = []
    for item in value[where] if where else [value]:
        for role, texts in parts:
            role = role[1:] if role[0] == "=" else item[role] or ""
            turns.append((ROLES.get(role, role), "\n".join(t for f in texts if (t := item[f]) or len(texts) == 1 and t is not None)))
    return turns


def escape(text: str) -> str:
    """Put a backslash after every character that may begin a control string."""
    return re.sub(r"[<\[\\]", r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[\\])\\", r"\1", text)


def format_turns(records: DataFrame) -> DataFrame:
    """Replace ``record`` (JSON text) by one row per turn: ``part`` (from 0, its
    place in the record), ``segment`` (its text in the template) and ``loss_start``
    and ``loss_end``, the characters of the segment under the loss (equal for all
    but the assistant's turns). Other columns stay. A null role or text is empty,
    and a null record has no turn."""
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, record in enumerate(batch.column("record").to_pylist()):
                for part, (role, text) in enumerate(turns_of(record) if record is not None else []):
                    head, body = f"{TURN_START}{escape(role).replace('\n', ' ')}\n", escape(text)
                    end = len(head) + len(body) * (role == ASSISTANT)
                    rows.append((i, part, head + body + TURN_END, len(head), end))
            i, part, segment, start, end = zip(*rows, strict=True) if rows else ((),) * 5
            yield with_columns(
                batch.drop_columns(["record"]).take(pa.array(i, pa.int64())), part=pa.array(part, pa.int32()), segment=pa.array(segment, pa.string()),
                loss_start=pa.array(start, pa.int64()), loss_end=pa.array(end, pa.int64()))

    return records.mapInArrow(formatted, schema_of(records.drop("record"), "part int", "segment string", "loss_start long", "loss_end long"))


def read_back(segments: DataFrame) -> DataFrame:
    """Check values of every conversation, read from its formatted ``segments(conv_id,
    turn, part, segment, loss_start, loss_end)`` in order: ``n_turns``, ``turns_sha256``
    (role and text, a line end after each), ``loss_chars`` and ``loss_sha256`` (the text
    under the loss) and ``formatted_chars``. Segments stream through in sorted order, so
    a conversation of any length takes no more memory than one batch."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kind = None

        def row(key, turns, said, chars, loss, size):
            return (key, turns, said.hexdigest(), chars, loss.hexdigest(), size)

        now, done = None, []
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for key, segment, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end")), strict=True):
                if now is None or now[0] != key:
                    done += [row(*now)] if now else []
                    now = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = segment[len(TURN_START):-len(TURN_END)].split("\n", 1)
                loss = unescape(segment[start:end])
                now[1] += 1
                now[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                now[3] += len(loss)
                now[4].update(loss.encode())
                now[5] += len(segment)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind if n == "conv_id" else None) for n, c in zip(names, zip(*done, strict=True), strict=True)], names=names)
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], kind if n == "conv_id" else None) for n, v in zip(names, row(*now), strict=True)], names=names)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "segment")
    return ordered.mapInArrow(digested, schema_of(
        segments.select("conv_id"), "n_turns long", "turns_sha256 string", "loss_chars long", "loss_sha256 string", "formatted_chars long"))


def turn_rows(conversations: DataFrame) -> DataFrame:
    """Records of a table that holds one turn (``role``, ``text``) per row."""
    return conversations.select("conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
