"""Conversations as training text that reads back exactly.

Turns are written between control strings. The text is parsed again, and a turn
that does not come back as it was gets its control strings escaped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A control string inside a text has one backslash more after its first character.
_CONTROL = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
_ROLE_SIGNS = {"\\": "\\\\", "\n": "\\n"}


def escape(text: str) -> str:
    """``text`` without control strings of its own."""
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"<\1", text)


def read_turn(chat: str, at: int = 0) -> tuple[str, str, int, int, int] | None:
    """Role, text, where the text starts and ends, and where the next turn starts; None if there is no turn at ``at``.

    A turn is the start string, a role, a line end, a text, the end string and a
    line end; role and text hold no control strings.
    """
    line = chat.find("\n", at)
    end = chat.find(END, at)
    whole = chat.startswith(START, at) and at < line < end and chat.startswith("\n", end + len(END))
    if not whole or chat.find(START, at + 1, end) >= 0:
        return None
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(chat[at + len(START) : line]))
    return role, unescape(chat[line + 1 : end]), line + 1, end, end + len(END) + 1


def write_turn(role: str, text: str) -> tuple[str, bool]:
    """One turn as text, and whether its control strings had to be escaped."""
    line = re.sub(r"[\\\n]", lambda m: _ROLE_SIGNS[m[0]], role)
    plain = f"{START}{line}\n{text}{END}\n"
    read = read_turn(plain)
    if read and read[:2] == (role, text) and read[-1] == len(plain):
        return plain, False
    return f"{START}{escape(line)}\n{escape(text)}{END}\n", True


def read_turns(chat: str) -> list[tuple[str, str, int, int]]:
    """Role, text and place of every turn; fails if anything else is in ``chat``."""
    turns, at = [], 0
    while at < len(chat):
        turn = read_turn(chat, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        turns.append(turn[:4])
        at = turn[4]
    return turns


_FORMATTED = "conv_id bigint, formatted string, learned array<struct<start: bigint, end: bigint>>, n_escaped bigint"
_READ = "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, learned_text string"


def format_chats(turns: DataFrame, learned_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """(conv_id, formatted, learned, n_escaped) for each conversation of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``formatted`` holds
    all turns in order of ``turn``; equal ones are ordered by role and text, and a
    null comes first. ``learned`` has start and end, in code points, of the texts
    of ``learned_roles``: the part that a model learns to write. ``n_escaped`` turns
    held control strings. ``read_turns`` gives back roles and texts exactly.

    A null role or text is empty; repeated rows stay; turns without a ``conv_id``
    belong to no conversation and are left out; other columns are ignored. A
    conversation becomes one string, so it has to fit into a row.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, chat in zip(batch["conv_id"].to_pylist(), batch["turns"]):
                source = [(t["role"] or "", t["text"] or "") for t in chat.as_py()]
                written = [write_turn(*t) for t in source]
                formatted = "".join(text for text, _ in written)
                read = read_turns(formatted)
                if [t[:2] for t in read] != source:
                    raise ValueError(f"conversation {conv_id} does not read back")
                learned = [{"start": t[2], "end": t[3]} for t in read if t[0] in learned_roles]
                rows.append({"conv_id": conv_id, "formatted": formatted, "learned": learned, "n_escaped": sum(e for _, e in written)})
            spans = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"conv_id": pa.int64(), "formatted": pa.string(), "learned": spans, "n_escaped": pa.int64()}))

    turn = F.struct("turn", "role", "text")
    chats = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.mapInArrow(write, _FORMATTED)


def read_chats(chats: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, learned_text), read back from what ``format_chats`` returns.

    ``learned_text`` joins the texts under the mask, as they were before escaping.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, chat, learned in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "learned"))):
                turns = [{"role": t[0], "text": t[1]} for t in read_turns(chat)]
                texts = [unescape(chat[s["start"] : s["end"]]) for s in learned]
                rows.append({"conv_id": conv_id, "formatted": chat, "turns": turns, "learned_text": "".join(texts)})
            turns = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"conv_id": pa.int64(), "formatted": pa.string(), "turns": turns, "learned_text": pa.string()}))

    return chats.select("conv_id", "formatted", "learned").mapInArrow(read, _READ)
