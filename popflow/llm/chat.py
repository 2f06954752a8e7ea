"""Chat formatting through any template, with each turn's place in the output.

A template is a function from a list of turns to one text.  Nothing else is
known of it: rendering successive prefixes of a conversation and comparing each
output with the one before shows which part a turn added, and whether the
template rewrote what it had said of earlier turns.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Template = Callable[[list[dict[str, str]]], str]

CONTEXT = 16  # latest turns that a template declared by only_appends is given at least
FORMATTED = "conv_id long, turn long, role string, piece string, piece_start long, text_start long, text_end long, learn boolean, rewritten long"

# Strings that steer this or other chat templates.
_CONTROL = re.compile(r"<\||</?s>|\[/?INST\]|<</?SYS>>")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with backslashes doubled and a backslash inside every control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def only_appends(template: Template) -> Template:
    """Declare that a template writes each turn by itself, after the others and whatever they are."""
    template.only_appends = True
    return template


@only_appends
def marked_turns(turns: list[dict[str, str]]) -> str:
    """Template that marks where each turn, its text and its end are."""
    return "".join(f"<|turn|>{t['role']}<|text|>{t['text']}<|end|>\n" for t in turns)


def read_piece(piece: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns in output of :func:`marked_turns`."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(piece)]


def _text_place(template: Template, turns: list[dict[str, str]], output: str) -> int | None:
    """Where ``output`` has the text of the last turn: where another text stands if the turn says that instead.

    None if the template changed the text.
    """
    other = "\ue000"
    while other in output:
        other += "\ue001"
    said = turns[-1]["text"]
    probe = template([*turns[:-1], turns[-1] | {"text": other}])
    at = probe.find(other)
    while at >= 0:
        if output.startswith(probe[:at] + said):
            return at
        at = probe.find(other, at + 1)
    return None


def _format(template: Template, context: int | None, learn_from: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, before, written = None, [], "", 0
        for batch in batches:
            out = []
            for conv, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                if conv != current or not turns:
                    current, turns, before, written = conv, [], template([]), 0
                    written = len(before)
                if context and len(turns) >= 2 * context:
                    turns = turns[-context:]
                    before = template(turns)
                said = escape(text or "")
                turns.append({"role": escape(role or ""), "text": said})
                after = template(turns)
                same = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
                at = _text_place(template, turns, after)
                if at is not None:
                    same = min(same, at)  # a text may begin like what stood there before
                piece, rewritten = after[same:], len(before) - same
                start = written - rewritten
                place = (start + at - same, start + at - same + len(said)) if at is not None else (None, None)
                out.append((conv, turn, role or "", piece, start, *place, role == learn_from and at is not None, rewritten))
                before, written = after, start + len(piece)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TYPES.values())], list(_TYPES))

    return rows


_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "piece": pa.string(),
    "piece_start": pa.int64(),
    "text_start": pa.int64(),
    "text_end": pa.int64(),
    "learn": pa.bool_(),
    "rewritten": pa.int64(),
}


def format_conversations(conversations: DataFrame, template: Template = marked_turns, context: int = CONTEXT, learn_from: str = "assistant") -> DataFrame:
    """The formatted conversations, a row for each turn, in order within a partition.

    ``piece`` is what the turn added to the conversation's output, from character
    ``piece_start``; ``text_start`` to ``text_end`` is its escaped text (null if
    the template changed it), which is learnt from if ``learn``.  ``rewritten``
    counts the characters of earlier output that the template took back; it is 0
    for templates that only append.

    Turns go by ``turn`` (null first), then role and text.  Null texts and roles
    are empty.  The template is given all turns so far each time, so the work grows
    with the square of a conversation's length.  Only templates declared by
    :func:`only_appends` are given no more than the latest ``context`` to twice as
    many turns, which changes nothing in their output; conversations then stream
    through a task without being held whole.
    """
    context = context if getattr(template, "only_appends", False) else None
    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format(template, context, learn_from), FORMATTED)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state: list = []

    def row() -> pa.RecordBatch:
        conv, n, turns, chars, learnt, size = state
        values = [conv, n, turns.hexdigest(), chars, learnt.hexdigest(), size]
        return pa.RecordBatch.from_arrays([pa.array([v]) if v is not None else pa.array([v], pa.int64()) for v in values], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        for r in batch.to_pylist():
            if not state or r["conv_id"] != state[0]:
                if state:
                    yield row()
                state = [r["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), r["piece_start"]]
            for role, text in read_piece(r["piece"]):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            state[5] += len(r["piece"])
            if r["learn"]:
                a = r["text_start"] - r["piece_start"]
                learnt = unescape(r["piece"][a : a + r["text_end"] - r["text_start"]])
                state[3] += len(learnt)
                state[4].update(learnt.encode("utf-8", "surrogatepass"))
    if state:
        yield row()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """A row for each conversation with digests of its turns and of what is learnt from.

    Everything is read back from ``piece``.  ``formatted`` must come straight from
    :func:`format_conversations` with :func:`marked_turns`: it relies on the order.
    """
    return formatted.mapInArrow(_digest, DIGESTS)
