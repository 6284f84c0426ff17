"""Chat training text in token-budgeted windows of whole turns.

Conversations stream through their tasks turn by turn, so that one of any length
needs the memory of a window only. Running sums of turn tokens choose how many new
turns a window takes; a further one starts with the system turn and as many of the
latest turns as the history budget allows. The loss mask covers each assistant turn
the first time it appears and never when it is repeated.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import batch_of, rows_of
from themetide.llm.tokens import encoding

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
#: Rows of an output batch.
_ROWS = 500


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some are, so that none looks like a mark."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int]:
    """A marked turn, and where its text starts."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    head = f"{START}{name}\n"
    return f"{head}{escape(text or '')}{END}\n", len(head)


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def _windows(turns: Iterator[tuple], count, budget: int, history: int) -> Iterator[tuple]:
    """(conversation, window, text, repeated turns, loss spans) from ordered (conversation, role, text) rows."""
    current, number = None, 0
    system: list[tuple] = []
    past: list[tuple] = []
    fresh: list[tuple] = []

    def window() -> tuple:
        repeated = (system + past) if number else []
        text, spans = [], []
        at = 0
        for k, (turn, head, _, role) in enumerate(repeated + fresh):
            if k >= len(repeated) and role == "assistant":
                spans.append({"start": at + head, "end": at + len(turn) - len(END) - 1})
            text.append(turn)
            at += len(turn)
        return current[0], number, "".join(text), len(repeated), spans

    for key, role, text in turns:
        if current != (key,):
            if fresh:
                yield window()
            current, number, system, past, fresh = (key,), 0, [], [], []
        turn, head = format_turn(role, text)
        one = (turn, head, count(turn), role)
        kept = sum(t[2] for t in (system + past if number else []) + fresh)
        if fresh and kept + one[2] > budget:
            yield window()
            seen, past, left = past + fresh, [], min(history, budget - one[2] - sum(t[2] for t in system))
            for earlier in reversed(seen):
                if earlier in system or earlier[2] > left:
                    break
                past.insert(0, earlier)
                left -= earlier[2]
            number, fresh = number + 1, []
        if role == "system" and not number and not fresh:
            system = [one]
        fresh.append(one)
    if fresh:
        yield window()


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", budget: int = 2048, history: int = 512,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Format every conversation as one or more windows of at most ``budget`` tokens.

    Turns go by ``turn_col`` (null last; equal ones by role and text). Null texts and roles
    are empty; rows without a conversation id form one conversation. A turn longer than the
    budget stays whole, alone with what must be repeated. Returns ``conv_id``, ``window`` from
    0, ``text``, ``repeated`` (how many of its first turns are repeats) and ``loss``, the
    character spans to learn from.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(folder).encode_ordinary
        yield from _in_batches(_windows(rows_of(batches), lambda t: len(encode(t)), budget, history), schema)

    ordered = (turns.select(turns[conv_col].cast("long").alias("conv"), turns[turn_col].alias("turn"),
                            turns[role_col].alias("role"), turns[text_col].alias("text"))
               .repartition("conv").sortWithinPartitions("conv", F.asc_nulls_last("turn"), "role", "text"))
    return ordered.select("conv", "role", "text").mapInArrow(
        form, "conv_id long, window int, text string, repeated int, loss array<struct<start:int,end:int>>")


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield batch_of(schema, held)
            held = []
    yield batch_of(schema, held)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    return [(_role(role), unescape(said)) for role, said in _TURN.findall(text)]


def read_loss(text: str, spans: list[dict]) -> str:
    """The unescaped text under a window's loss spans."""
    return "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
