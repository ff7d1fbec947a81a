"""Formatting conversations with any chat template, and finding each turn in the result.

A template is a function from turns to text, and nothing is known about how it works. It renders the
first turn, then the first two, and so on: what an output adds to the one before is the latest turn's
span. A second rendering, in which that turn says only a mark, shows where its text lies inside the
span. A template that changes what it wrote about earlier turns gives itself away, as its output then
no longer begins with the one before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Turns = list[tuple[str, str]]

#: The instruction template's control strings without their first character. Inside roles and texts
#: they get a backslash after that character, and so do those that have backslashes there already.
CONTROL = r"(?:/?s>|/?INST\]|ROLE\]|TEXT\])"
ESCAPED = rf"([<\[])\\(\\*{CONTROL})"
UNESCAPED = re.compile(rf"([<\[])(\\*{CONTROL})")
TURN = re.compile(r"<s>(?:\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[TEXT\](.*?)</s>|(.*?)</s>)", re.DOTALL)

#: What :func:`locate` finds.
NUMBERS = ["start", "end", "text_start", "text_end"]
SPAN = pa.struct([("role", pa.string()), *((name, pa.int32()) for name in NUMBERS), ("learned", pa.bool_())])
LOCATED = pa.struct([("formatted", pa.string()), ("turns", pa.list_(SPAN)), ("rewriting", pa.list_(pa.int32()))])
TALK = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    return UNESCAPED.sub(r"\1\\\2", text) if "<" in text or "[" in text else text


def unescape(text: str | F.Column) -> str | F.Column:
    """Undo :func:`escape`, in a string or a column."""
    if isinstance(text, str):
        return re.sub(ESCAPED, r"\1\2", text)
    return F.regexp_replace(text, ESCAPED, "$1$2")


def instruct(turns: Turns) -> str:
    """``<s>[INST] question [/INST]<s>answer</s>``; other roles are written out before their text."""
    forms = {"user": "<s>[INST] {1} [/INST]", "assistant": "<s>{1}</s>"}
    return "".join(
        forms.get(role, "<s>[ROLE]{0}[TEXT]{1}</s>").format(escape(role), escape(text)) for role, text in turns
    )


def read_instruct(formatted: str) -> Turns:
    """The turns that :func:`instruct` wrote."""
    found = []
    for user, role, text, assistant in (match.groups() for match in TURN.finditer(formatted)):
        if user is not None:
            found.append(("user", unescape(user)))
        elif role is not None:
            found.append((unescape(role), unescape(text)))
        else:
            found.append(("assistant", unescape(assistant)))
    return found


def shared_length(one: str, other: str) -> int:
    """How many first characters two strings share."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[low:middle] == other[low:middle] else (low, middle - 1)
    return low


def locate(template: Callable[[Turns], str], turns: Turns, learned: set[str]) -> dict:
    """The rendered conversation, each turn's span in it, and the turns that rewrote earlier output."""
    before, spans, rewriting = "", [], []
    for k, (role, text) in enumerate(turns):
        after = template(turns[: k + 1])
        start = len(before)
        if not after.startswith(before):
            start = shared_length(before, after)
            rewriting.append(k)
            for span in spans:
                if span["end"] is not None and span["end"] > start:
                    span.update(start=None, end=None, text_start=None, text_end=None, learned=False)
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in role and c not in text)
        marked = template([*turns[:k], (role, mark)])
        at = marked.find(mark, shared_length(after, marked))
        rest = len(marked) - at - 1
        found = at >= 0 and at + rest <= len(after) and after.startswith(marked[:at]) and after.endswith(marked[at + 1 :])
        place = {"text_start": at, "text_end": len(after) - rest} if found else {"text_start": None, "text_end": None}
        spans.append({"role": role, "start": start, "end": len(after), **place, "learned": found and role in learned})
        before = after
    return {"formatted": before, "turns": spans, "rewriting": rewriting}


def format_chats(
    conversations: DataFrame,
    template: Callable[[Turns], str] = instruct,
    learned: tuple[str, ...] = ("assistant",),
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its column ``conv_col``, ``formatted``, ``turns`` and ``rewriting``.

    ``turns`` has each turn's role, the span it takes in ``formatted`` and that of its text, in
    characters from 0, and whether the text is to be learned (roles in ``learned``): the loss mask.
    ``rewriting`` lists the turns, from 0, at which the template changed earlier output. Spans that
    such a turn changed are null and not learned; to learn from them, format the conversation as it
    was before that turn. A text that the template drops or alters by its context has no text span.

    Turns are ordered by ``turn_col``, null first, then by role and text. Null roles and texts count
    as empty, and repeated rows are turns of their own. Other columns are ignored. A conversation is
    one text in the end, so it is formatted in one task; its time grows with turns times length.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role, text)))

    @F.arrow_udf(from_arrow_type(LOCATED))
    def rendered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            talks = ([(turn["role"], turn["text"]) for turn in talk] for talk in batch.to_pylist())
            yield pa.array([locate(template, talk, set(learned)) for talk in talks], LOCATED)

    grouped = conversations.groupBy(F.col(conv_col)).agg(turns.alias("talk"))
    return grouped.select(conv_col, rendered("talk").alias("found")).select(conv_col, "found.*")


def read_chats(formatted: F.Column, reader: Callable[[str], Turns] = read_instruct) -> F.Column:
    """The turns (array of role and text) that can be read back from formatted conversations."""

    @F.arrow_udf(from_arrow_type(TALK))
    def turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            talks = (reader(text) if text is not None else None for text in batch.to_pylist())
            yield pa.array([talk and [dict(zip(("role", "text"), turn, strict=True)) for turn in talk] for talk in talks], TALK)

    return turns(formatted)


def learned_text(formatted: F.Column, turns: F.Column) -> F.Column:
    """All text under the loss mask, as the conversation had it, end to end."""

    def text(turn: F.Column) -> F.Column:
        start = turn["text_start"]
        return unescape(F.substring(formatted, start + 1, turn["text_end"] - start))

    return F.array_join(F.transform(F.filter(turns, lambda turn: turn["learned"]), text), "")
