"""Chat conversations as token sequences in which shared beginnings stand once.

A turn is written ``[INST]role[/INST]text</s>``. Strings in a role or text that look
like these marks get a backslash, which reading takes away again.

Conversations are sorted by their turns, so those with the same first turns lie side
by side. A sequence holds a piece of their prefix tree, depth first: a turn shared by
several conversations is written once, before all its continuations. Each token has
the position it has in its conversation, and each turn the intervals of the sequence
that its ancestors fill: its tokens attend to those and to the turn itself, never to
other branches. A tree too large for one sequence goes on in the next one, which
starts again from the shared turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwave.llm.conversations import turn_path
from loadwave.llm.vocabularies import BYTE_LEVEL_FILE, byte_level_encoding, vocabulary_path

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
MARK = re.compile(r"([<\[])(\\*)(/?(?:INST\]|s>))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:INST\]|s>))")
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: Conversations in one sequence; copies add no tokens, so tokens alone don't bound it.
MOST_MEMBERS = 2048

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
SEQUENCES = pa.schema([
    ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("learned", pa.list_(pa.bool_())),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ancestors", pa.list_(SPAN))]))),
    ("members", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
])
SEQUENCE_COLUMNS = (
    "token_ids array<int>, position_ids array<int>, learned array<boolean>, "
    "turns array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>, "
    "members array<struct<conv_id: long, last_turn: int>>"
)
RESTORED = "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, formatted_chars long"


def escape(text: str) -> str:
    return MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class TreeSequence:
    """One sequence while it is written, with the turns from the root to the latest one."""

    def __init__(self, encode):
        self.encode = encode
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.learned: list[np.ndarray] = []
        self.turns: list[dict] = []
        self.members: list[dict] = []
        self.path: list[tuple[tuple[str, str], int, int, list[tuple[int, int]]]] = []  # turn, its number, end position, intervals
        self.length = 0

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many of the first turns are on the path already."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int, turns: list[tuple[str, str]], known: int, fresh: list[tuple[np.ndarray, slice]]) -> None:
        """Write the turns after the first ``known`` ones, given as ``fresh`` tokens, below them."""
        del self.path[known:]
        for turn, (ids, text) in zip(turns[known:], fresh, strict=True):
            position, above = (self.path[-1][2], self.path[-1][3]) if self.path else (0, [])
            start, end = self.length, self.length + len(ids)
            mask = np.zeros(len(ids), dtype=bool)
            mask[text] = turn[0] == LEARNED_ROLE
            self.ids.append(ids)
            self.positions.append(np.arange(position, position + len(ids)))
            self.learned.append(mask)
            self.turns.append({"start": start, "end": end, "ancestors": [{"start": a, "end": b} for a, b in above]})
            joined = above and above[-1][1] == start
            intervals = [*above[:-1], (above[-1][0], end)] if joined else [*above, (start, end)]
            self.path.append((turn, len(self.turns) - 1, position + len(ids), intervals))
            self.length = end
        self.members.append({"conv_id": conv_id, "last_turn": self.path[-1][1] if self.path else -1})

    def row(self) -> pa.RecordBatch:
        tokens = [np.concatenate(x) if x else np.zeros(0, t) for x, t in
                  ((self.ids, np.int32), (self.positions, np.int32), (self.learned, bool))]
        columns = [pa.array([x], f.type) for x, f in zip([*tokens, self.turns, self.members], SEQUENCES, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=SEQUENCES)


def turn_tokens(encode, role: str, text: str) -> tuple[np.ndarray, slice]:
    """A turn's tokens, and where those of its text lie."""
    head, body, end = (encode(x) for x in (OPEN + escape(role) + CLOSE, escape(text), END))
    return np.array(head + body + end, np.int32), slice(len(head), len(head) + len(body))


def format_conversations(conversations: DataFrame, capacity: int = 16384, vocabulary: str | None = None) -> DataFrame:
    """Token sequences of all conversations (``conv_id``, ``turns`` of role and text), shared first turns once.

    A row is one sequence of at most ``capacity`` tokens; only a conversation longer
    than that makes a longer one. ``learned`` marks the tokens of assistant texts.
    ``turns`` holds each turn's place and the intervals of its ancestors, ``members``
    the number of every conversation's last turn (-1 if it has none). NULL roles and
    texts are empty; copies of a conversation share all their turns. An empty table
    gives no sequence. Other columns are not looked at.
    """
    path = vocabulary_path(vocabulary, BYTE_LEVEL_FILE)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoding(path, False)[0].encode_ordinary
        sequence = TreeSequence(encode)
        for conv_id, turns in ((c.as_py(), t.as_py()) for b in batches for c, t in zip(b.column(0), b.column(1), strict=True)):
            turns = [(t["role"] or "", t["text"] or "") for t in turns or []]
            known = sequence.shared(turns)
            fresh = [turn_tokens(encode, *turn) for turn in turns[known:]]
            full = sequence.length + sum(len(ids) for ids, _ in fresh) > capacity or len(sequence.members) == MOST_MEMBERS
            if full and sequence.members:
                yield sequence.row()
                sequence = TreeSequence(encode)
                fresh, known = [turn_tokens(encode, *turn) for turn in turns[:known]] + fresh, 0
            sequence.add(conv_id, turns, known, fresh)
        if sequence.members:
            yield sequence.row()

    ordered = conversations.select("conv_id", "turns", F.coalesce(turn_path(F.col("turns")), F.lit(b"")).alias("path"))
    ordered = ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(written, SEQUENCE_COLUMNS)


def restore_conversations(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every conversation read back from the sequences' tokens alone.

    ``learned`` holds the texts under the loss mask, one for each stretch of it, and
    ``formatted_chars`` the length of the conversation as it is written for the model.
    """
    path = vocabulary_path(vocabulary, BYTE_LEVEL_FILE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_level_encoding(path, False)[0].decode_bytes
        schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                            ("learned", pa.list_(pa.string())), ("formatted_chars", pa.int64())])

        def one(ids: np.ndarray, learned: np.ndarray, turns: list[dict], last: int) -> dict:
            spans = [*turns[last]["ancestors"], turns[last]] if last >= 0 else []
            places = np.concatenate([np.arange(s["start"], s["end"]) for s in spans]) if spans else np.zeros(0, int)
            text = decode(ids[places].tolist()).decode()
            parts = [turn.removeprefix(OPEN).split(CLOSE) for turn in text.split(END)[:-1]]
            edges = np.flatnonzero(np.diff(learned[places].astype(int), prepend=0, append=0))
            stretches = [decode(ids[places[a:b]].tolist()).decode() for a, b in zip(edges[::2], edges[1::2], strict=True)]
            return {"turns": [{"role": unescape(role), "text": unescape(body)} for role, body in parts],
                    "learned": [unescape(x) for x in stretches], "formatted_chars": len(text)}

        for row in (row for batch in batches for row in range(len(batch)) for row in [batch.slice(row, 1)]):
            ids, learned = (row.column(c).values.to_numpy(zero_copy_only=False)[row.column(c).offsets[0].as_py():] for c in ("token_ids", "learned"))
            turns = row.column("turns")[0].as_py()
            held, size, before, found = [], 0, None, {}
            for member in row.column("members")[0].as_py():
                if member["last_turn"] != before:  # copies lie side by side
                    before, found = member["last_turn"], one(ids, learned, turns, member["last_turn"])
                held.append({"conv_id": member["conv_id"]} | found)
                size += found["formatted_chars"]
                if size > 1 << 20:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return sequences.mapInArrow(read, RESTORED)
