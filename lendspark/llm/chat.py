"""Training text from the event logs of chats.

A chat arrives as a log: messages start, grow by streamed deltas, are edited or
generated anew.  The log is partitioned by conversation and sorted by sequence
number, then folded into final messages in one pass, which are rendered with a
template.  Only the conversation at hand is held; its rendered text is one value.

Control strings of the template that occur inside a message get a backslash
after their first character, and those that have backslashes there get one more,
so the text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BEGIN = "<s>"
# What stands before and after a message of each role; other roles are named in the text.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>>", "<</SYS>>")}
NAMED = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")
_CONTROL = re.compile(r"(\[)(\\*)(/?INST\])|(<)(\\*)(/?s>|</?SYS>>|</?ROLE>>|<TEXT>>)")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>(?P<system>.*?)<</SYS>>"
    r"|<<ROLE>>(?P<role>.*?)<<TEXT>>(?P<text>.*?)<</ROLE>>| (?P<assistant>.*?) </s>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m[1] or m[4]}{(m[2] or m[5] or '')[1:]}{m[3] or m[6]}", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The text of a conversation, and where in it the assistant's words start and end."""
    parts, at, starts, ends = [BEGIN], len(BEGIN), [], []
    for role, text in turns:
        before, after = MARKS.get(role) or (f"{NAMED[0]}{escape(role)}{NAMED[1]}", NAMED[2])
        text = escape(text)
        if role == "assistant":
            starts.append(at + len(before))
            ends.append(at + len(before) + len(text))
        parts += [before, text, after]
        at += len(before) + len(text) + len(after)
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """The role and text of every turn of a rendered conversation."""
    turns, at = [], len(BEGIN)
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at {at}")
        role = next(name for name in ("user", "assistant", "system", "text") if found[name] is not None)
        turns.append((unescape(found["role"]) if role == "text" else role, unescape(found[role])))
        at = found.end()
    return turns


class _Chat:
    """Messages of one conversation as its events leave them."""

    def __init__(self) -> None:
        self.messages: dict[int, tuple[str, list[str]]] = {}

    def apply(self, message: int, kind: str, role: str | None, text: str | None) -> None:
        was, parts = self.messages.get(message, ("", []))
        if kind in ("start", "edit", "regenerate"):
            parts.clear()
        parts.append(text or "")
        self.messages[message] = was if role is None else role, parts

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(parts)) for role, parts in self.messages.values()]


FORMATTED = "conv_id bigint, formatted string, loss_starts array<int>, loss_ends array<int>"


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, chat, done, held = None, None, [], 0

    def batch() -> pa.RecordBatch:
        ids, texts, starts, ends = zip(*done, strict=True)
        done.clear()
        lists = [pa.array(x, pa.list_(pa.int32())) for x in (starts, ends)]
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), *lists], ["conv_id", "formatted", "loss_starts", "loss_ends"])

    for rows in batches:
        for conversation, message, kind, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "message", "kind", "role", "text")), strict=True):
            if chat is None or conversation != now:
                if chat is not None:
                    done.append((now, *render(chat.turns())))
                    held += len(done[-1][1])
                now, chat = conversation, _Chat()
            chat.apply(message, kind, role, text)
            if held > 4_000_000:
                yield batch()
                held = 0
    if chat is not None:
        done.append((now, *render(chat.turns())))
        yield batch()


def format_chats(events: DataFrame) -> DataFrame:
    """``conv_id``, the ``formatted`` text, and the spans of it to train on.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``.
    Kind ``start`` opens a message, ``delta`` adds to it, ``edit`` and
    ``regenerate`` replace what it said; an unknown kind adds like a delta.  A
    null role leaves the role as it is (at first: empty), a null text is empty.
    Messages stand in the order of their first events.  Events of one message
    need different ``seq``.  Rows with a null ``conv_id`` form one conversation.
    """
    ordered = events.select("conv_id", "seq", "message", "kind", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message")
    return ordered.mapInArrow(_fold, FORMATTED)


DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = []
        for row in rows.to_pylist():
            turns = parse(row["formatted"])
            loss = "".join(unescape(row["formatted"][a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True))
            all_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
            out.append((row["conv_id"], len(turns), hashlib.sha256(all_turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(row["formatted"])))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*out, strict=True)) or [()] * len(kinds)
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], [x.split()[0] for x in DIGESTS.split(", ")])


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted chats say when read back: turns and trained text, counted and hashed."""
    return formatted.mapInArrow(_digest, DIGESTS)
