"""Training examples from conversations: one for every reply, with all turns before it as context.

A turn is written as ``[INST role] text [/INST]``, an assistant's reply as its text and ``</s>``. Where
a text holds one of these control strings itself, a backslash inside breaks it up; removing the
backslashes gives the text back exactly. Only the last reply of an example is trainable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
BATCH_CHARACTERS = 4_000_000  # of examples that are held at a time; a longer one stays whole
_EXAMPLE = "conv_id long, example int, text string, loss_start int, loss_end int, final boolean"
_READ = "conv_id long, n_turns long, turns string, loss string, formatted_chars long"

_CONTROL = re.compile(r"\\|(?<=<)(?=/s>)|(?<=\[)(?=/?INST)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"\[INST ((?:[^\\\]]|\\.)*)\] (.*?) \[/INST\]|(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings in a text, reversibly."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_examples(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int, bool]]:
    """Examples of one conversation, given as (role, text): text, the start and end of what is
    trainable, and whether it is the last one.

    Turns after the last reply form one more example with nothing to train on, so that no turn is
    lost; so does a conversation without replies.
    """
    context = ""
    for k, (role, text) in enumerate(turns, 1):
        start = len(context)
        if role == REPLY_ROLE:
            context += escape(text) + "</s>"
            yield context, start, len(context) - len("</s>"), k == len(turns)
        else:
            context += f"[INST {escape(role).replace(']', chr(92) + ']')}] {escape(text)} [/INST]"
    if not turns or turns[-1][0] != REPLY_ROLE:
        yield context, len(context), len(context), True


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of an example."""
    return [(REPLY_ROLE, unescape(m[3])) if m[1] is None else (unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples grow with every turn, so they leave in batches of bounded size, also within a conversation."""
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_())
    names = ["conv_id", "example", "text", "loss_start", "loss_end", "final"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    rows, held = [], 0
    for batch in batches:
        for conv, turns in zip(batch.column("conv_id"), batch.column("turns")):
            for k, example in enumerate(write_examples([(t["role"], t["text"]) for t in turns.as_py()])):
                if rows and held + len(example[0]) > BATCH_CHARACTERS:
                    yield batch_of(rows)
                    rows, held = [], 0
                rows.append((conv.as_py(), k, *example))
                held += len(example[0])
    if rows:
        yield batch_of(rows)


def _turns(conversations: DataFrame) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (its number from 0), text, loss_start and loss_end (the
    code points that are trainable) and final (whether it is the last of its conversation).

    ``conversations`` needs conv_id, turn, role and text; others are ignored. Turns are ordered by
    turn, ties by role and text; repeated rows stay. A null role or text counts as empty.
    """
    return _turns(conversations).mapInArrow(_write, _EXAMPLE)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trainable text comes from every example, the turns from the last one of each conversation."""
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    loss, size = [], 0
    for batch in batches:
        rows = []
        for conv, text, start, end, final in zip(*(batch.column(c) for c in ("conv_id", "text", "loss_start", "loss_end", "final"))):
            text = text.as_py()
            loss.append(unescape(text[start.as_py() : end.as_py()]))
            size += len(text)
            if final.as_py():
                turns = read_turns(text)
                rows.append((conv.as_py(), len(turns), "".join(f"{role}\n{text}\n" for role, text in turns), "".join(loss), size))
                loss, size = [], 0
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "n_turns", "turns", "loss", "formatted_chars"])


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: conv_id, n_turns, turns (role and text, a line end after
    each), loss (all trainable text, in order) and formatted_chars. The examples of a conversation
    must stand together in order, as ``format_conversations`` returns them."""
    return formatted.mapInArrow(_read, _READ)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the result."""
    # Read where they are written, so that the examples never leave their task.
    return _turns(conversations).mapInArrow(lambda batches: _read(_write(batches)), _READ).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
