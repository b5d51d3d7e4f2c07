"""Format conversations with any chat template, and find what to train on in its output.

A template is a function from a list of (role, text) turns to one string. It
is used as a black box: each turn is located by rendering the conversation up
to it and comparing with the rendering before it. If the earlier output does
not stay as it was, the template rewrites history and the turn is marked. The
part of a turn that holds its text is found by rendering two other texts in
its place.

Conversations stream through sorted partitions turn by turn. A template always
gets the whole conversation so far, so its work grows with the square of the
number of turns. If it is declared to render each turn by itself, only the last
turns of a long conversation are kept and rendered again, and memory does not
follow its length.

A null role or text counts as an empty one. Turns come in order of turn (null
first), then role and text; repeated rows are turns of their own. Columns other
than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

BEGIN, END = "<|im_start|>", "<|im_end|>"
WINDOW = 16  # turns that are rendered again at least, once there are more than twice as many, if each is rendered by itself

SCHEMA = "conv_id long, position long, formatted string, text_start int, text_end int, trained boolean, rewrites_history boolean"


def escape(text: str) -> str:
    """Text in which no control string is left: a backslash goes between < and |, after any that are there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def marked_turns(turns: Turns) -> str:
    """The usual template: every turn between control strings, with its role on the first line."""
    return "".join(f"{BEGIN}{_role_line(role)}\n{escape(text)}{END}\n" for role, text in turns)


def read_marked_turns(formatted: str) -> Turns:
    """The turns that `marked_turns` was given."""
    pattern = re.escape(BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n"
    return [(_read_role(role), unescape(text)) for role, text in re.findall(pattern, formatted, re.S)]


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    n = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None)
    return min(len(a), len(b)) if n is None else n


class IncrementalFormatter:
    """Renders one conversation turn by turn; independent: the template's output for a turn does not depend on the others."""

    def __init__(self, template: Callable[[Turns], str], independent: bool = False):
        self.template, self.independent, self.turns, self.output = template, independent, [], template([])

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """What the template puts out for the next turn, where in it the text lies, and whether earlier output changed."""
        grown = self.template([*self.turns, (role, text)])
        rewrites = not grown.startswith(self.output)
        new = grown[_shared(grown, self.output) if rewrites else len(self.output) :]
        start, end = self._text_span(role, new) if not rewrites else (0, 0)
        self.turns.append((role, text))
        self.output = grown
        if self.independent and len(self.turns) > 2 * WINDOW:
            recent = self.turns[-WINDOW:]
            before = self.template(recent[:-1])
            self.turns, self.output = recent, self.template(recent)
            rewrites |= self.output[len(before) :] != new  # the output depends on turns further back
        return new, start, end, rewrites

    def _text_span(self, role: str, new: str) -> tuple[int, int]:
        one, two = (self.template([*self.turns, (role, probe)])[len(self.output) :] for probe in ("0", "1"))
        start, after = _shared(one, two), _shared(one[::-1], two[::-1])
        return (start, len(new) - after) if start + after < len(one) else (0, 0)  # the template may leave the text out


def format_conversations(turns: DataFrame, template: Callable[[Turns], str] = marked_turns, trained_role: str = "assistant", independent: bool | None = None) -> DataFrame:
    """One row per turn, each conversation's in order and in one partition.

    formatted holds the turn's part of the output; the conversation's is their
    concatenation. Characters text_start to text_end of it hold the turn's
    text, which is under the loss mask where `trained` is true. independent:
    the template renders each turn by itself, as `marked_turns` does; only then
    are long conversations rendered in part.
    """
    independent = template is marked_turns if independent is None else independent
    ordered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(partial(_format_batches, template, trained_role, independent), SCHEMA)


def _format_batches(template: Callable[[Turns], str], trained_role: str, independent: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, position, formatter = object(), 0, None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if formatter is None or conv_id != current:
                current, position, formatter = conv_id, 0, IncrementalFormatter(template, independent)
            new, start, end, rewrites = formatter.add(role, text)
            rows.append((conv_id, position, formatter.template([]) + new if not position else new, start, end, role == trained_role and not rewrites, rewrites))
            position += 1
        if rows:
            types = (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_())
            names = [column.split()[0] for column in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the output, and digest each one's turns and trained text."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(_digest_batches, schema)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current = None  # conversation, turns, digest of turns, trained characters, their digest, characters of output

    def row() -> list:
        return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in current]

    for batch in batches:
        done = []
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "position", "formatted", "text_start", "text_end", "trained"))
        for conv_id, position, formatted, start, end, trained in zip(*columns, strict=True):
            if position == 0:
                done += [row()] if current else []
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_marked_turns(formatted):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            if trained:
                text = unescape(formatted[start:end])
                current[3] += len(text)
                current[4].update(text.encode())
            current[5] += len(formatted)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row()], names)
