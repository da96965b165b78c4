"""Turn conversations into training text, with the stretches that a model learns from.

The chat template is a black box.  The turns of a conversation are rendered
step by step, each time with one more turn.  Comparing consecutive outputs
shows where each turn lies and whether the template rewrote earlier turns.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# With a template that treats each turn by itself, turns with numbers in the same
# range of this width are rendered together, so that a conversation of any length
# is dealt to many tasks.
TURNS_PER_TEXT = 128

# Stands in for a turn's text to find what the template puts around it.
_PROBE = "\ue000"

_SIGNS = r"(?:/?INST|/?ROLE|TEXT)\]|/?s>"
_CONTROL = re.compile(rf"([\[<])(\\*)({_SIGNS})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*)({_SIGNS})")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[TEXT\](.*?)\[/ROLE\]|(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruct_template(turns: list[Turn]) -> str:
    """``[INST] user [/INST]assistant</s>``; other roles stand in ``[ROLE]role[TEXT]text[/ROLE]``."""
    forms = {"user": "[INST] {1} [/INST]", "assistant": "{1}</s>"}
    return "".join(forms.get(role, "[ROLE]{0}[TEXT]{1}[/ROLE]").format(escape(role), escape(text)) for role, text in turns)


def read_instruct(text: str) -> list[Turn]:
    """The turns of a text that :func:`instruct_template` made."""
    turns = []
    for found in _TURN.finditer(text):
        user, role, other, assistant = found.groups()
        if user is not None:
            turns.append(("user", unescape(user)))
        elif assistant is not None:
            turns.append(("assistant", unescape(assistant)))
        else:
            turns.append((unescape(role), unescape(other)))
    return turns


@dataclass
class Rendered:
    """One training text: where each turn's own text stands in it, and whether it replaces earlier output."""

    text: str
    places: list[tuple[int, int, int]]
    rewritten: bool


def render_step_by_step(turns: list[Turn], template: Template) -> list[Rendered]:
    """Render ever longer beginnings of a conversation and locate each turn.

    ``places`` has (turn, start, end) in code points.  A template that only
    appends gives one text.  One that rewrites history gives a new text at each
    turn where it does so; in it only turns from there on are located, so each
    turn is located once.  A turn that the template holds back is located when a
    later one brings it along; one that it leaves out has no place.
    """
    return list(_rendered(turns, template))


def _rendered(turns: list[Turn], template: Template) -> Iterator[Rendered]:
    current = Rendered(template([]), [], False)
    held: list[int] = []
    for k in range(len(turns)):
        whole = template(turns[: k + 1])
        if not whole.startswith(current.text):
            if current.places:
                yield current
            common = len(os.path.commonprefix([current.text, whole]))
            current = Rendered("", [], True)
        else:
            common = len(current.text)
        current.text = whole
        found = []
        for j in [*held, k]:
            probe = template([*turns[:j], (turns[j][0], _PROBE), *turns[j + 1 : k + 1]])
            before = probe.find(_PROBE, common)
            if before < 0:
                before = probe.rfind(_PROBE)
            if before >= 0:
                found.append((j, before, len(whole) - (len(probe) - before - 1)))
        current.places += found
        # What the next turn shown does not bring along has been left out.
        held = [] if found and found[-1][0] == k else [*held, k]
    if current.places:
        yield current


def format_conversations(
    turns: DataFrame, template: Template = instruct_template, *, learned_role: str = "assistant", separable: bool | None = None
) -> DataFrame:
    """Training texts of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as empty, null turns come first, and turns with equal numbers
    follow by role and text.

    A template is ``separable`` if it treats each turn by itself, so that the
    text of a conversation is the texts of its turns, one after the other.  Only
    then are long conversations rendered in parts; any other template sees each
    conversation whole.  By default only :func:`instruct_template` counts as
    separable.

    Returns ``conv_id``, ``part`` (the range of turn numbers, or 0 for a whole
    conversation), ``piece`` (0, or more if the template rewrites history), ``text``,
    ``loss`` (stretches of the learned role's own text, start and end in code
    points) and ``rewritten``.
    """
    if separable is None:
        separable = template is instruct_template
    part = F.floor(F.col("turn") / TURNS_PER_TEXT) if separable else F.lit(0)
    rows = turns.select("conv_id", part.cast("long").alias("part"), "turn", "role", "text")
    rows = rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    schema = "conv_id long, part long, piece int, text string, loss array<struct<start:long,end:long>>, rewritten boolean"
    loss_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), loss_type, pa.bool_()]
    names = ["conv_id", "part", "piece", "text", "loss", "rewritten"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns], strict=True))
        out: list[tuple] = []
        for (conv_id, part), group in groupby(stream, key=lambda r: r[:2]):
            said = [(role or "", text or "") for *_, role, text in group]
            for piece, made in enumerate(_rendered(said, template)):
                loss = [{"start": a, "end": b} for k, a, b in made.places if said[k][0] == learned_role]
                out.append((conv_id, part, piece, made.text, loss, made.rewritten))
                if sum(len(o[3]) for o in out[-50:]) > 1_000_000 or len(out) >= 500:
                    yield _batch(out, types, names)
                    out = []
        if out:
            yield _batch(out, types, names)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations, per conversation.

    ``turns_sha256`` covers role and text of each turn, ``loss_sha256`` all text
    that a model learns from.  Texts stream through the digests, so a very long
    conversation needs no more memory than a short one.
    """
    texts = format_conversations(turns).select("conv_id", "part", "piece", "text", "loss")
    texts = texts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns], strict=True))
        out = []
        for conv_id, group in groupby(stream, key=lambda r: r[0]):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = 0
            for *_, text, loss in group:
                formatted += len(text)
                for role, content in read_instruct(text):
                    n_turns += 1
                    said.update(f"{role}\n{content}\n".encode())
                for place in loss:
                    content = unescape(text[place["start"] : place["end"]])
                    loss_chars += len(content)
                    learned.update(content.encode())
            out.append((conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted))
            if len(out) >= 5_000:
                yield _batch(out, types, names)
                out = []
        if out:
            yield _batch(out, types, names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return texts.mapInArrow(run, schema)
