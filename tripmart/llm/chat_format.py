"""Chat conversations as training text, with a loss mask over the assistant's words."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Render = Callable[[list[tuple[str, str]]], str]

_CONTROL = re.compile(r"\\|#{3,}|<(?=/turn>)")
_ESCAPED = re.compile(r"\\([\\hlc])")
_CODES = {"\\": "\\\\", "#": "\\h", "<": "\\l"}
_PLAIN = {"\\": "\\", "h": "#", "l": "<", "c": ":"}
_TURN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without anything that the template could take for a mark of its own."""
    return _CONTROL.sub(lambda m: "".join(_CODES[c] for c in m[0]), text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def plain_template(turns: list[tuple[str, str]]) -> str:
    """The default template: ``### role: text</turn>`` on a line for each turn."""
    return "".join(
        f"### {escape(role).replace(':', chr(92) + 'c')}: {escape(text)}</turn>\n"
        for role, text in turns
    )


def parse_plain_template(text: str) -> list[tuple[str, str]]:
    """The turns that :func:`plain_template` rendered."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def _added_turn(
    before: str, earlier: list[tuple[str, str]], turn: tuple[str, str], render: Render
) -> tuple[str, int, int] | None:
    """What the output of ``earlier`` and ``turn`` adds to ``before``, the output of ``earlier``.

    Returns the whole output and where the turn's own text stands in it. Two one-letter stand-ins
    for the text differ first where it begins, and an empty one shows how long it is. None if the
    output does not continue the one before.
    """
    role, _ = turn
    after = render([*earlier, turn])
    a, b, empty = (render([*earlier, (role, probe)]) for probe in ("a", "b", ""))
    start = len(commonprefix([a, b]))
    if not after.startswith(before) or start < len(before) or not after.startswith(a[:start]):
        return None
    return after, start, start + len(after) - len(empty)


def locate_turns(
    turns: list[tuple[str, str]], render: Render
) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where in it each turn's own text stands.

    ``render`` is a black box. It is given one turn more at a time: what an output adds to the
    one before is that turn. Rendering every turn after only the two before it keeps the cost of
    long conversations in proportion; one rendering of the whole shows whether the pieces add up
    to it. If they don't, the turns are located again after all turns before them. If even then an
    output does not continue the one before, the template rewrites history and no place in it is
    reliable: the places are None.
    """
    whole = render(turns)
    for context in (2, len(turns)):
        pieces, spans = [render([])], []
        place = len(pieces[0])
        for i, turn in enumerate(turns):
            earlier = turns[max(0, i - context) : i]
            before = render(earlier)
            added = _added_turn(before, earlier, turn, render)
            if added is None:
                break
            after, start, end = added
            spans.append((place + start - len(before), place + end - len(before)))
            pieces.append(after[len(before) :])
            place += len(pieces[-1])
        if len(spans) == len(turns) and "".join(pieces) == whole:
            return whole, spans
    return whole, None


def format_conversations(
    conversations: DataFrame, render: Render = plain_template, learn_from: str = "assistant"
) -> DataFrame:
    """One training text per conversation, with the spans that count for the loss.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has
    ``conv_id``, ``formatted``, ``loss_spans`` (start and end in code points of the texts of role
    ``learn_from``) and ``rewrites_history`` (true if the template changes earlier turns when
    later ones arrive; such a conversation has no loss spans).

    Turns are ordered by ``turn``, NULL first, then by role and text, so repeated turn numbers
    give the same output on every run; repeated rows are repeated turns. A NULL role or text is
    empty. Other columns are ignored, and an empty table gives an empty result. A conversation is
    one text, so one task renders it; conversations are spread over all tasks.
    """

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks, rewritten = [], [], []
            for turns in batch["turns"].to_pylist():
                said = [(t["role"], t["text"]) for t in turns]
                text, spans = locate_turns(said, render)
                texts.append(text)
                rewritten.append(spans is None)
                masks.append(
                    [
                        {"start": start, "end": end}
                        for (role, _), (start, end) in zip(said, spans or [], strict=False)
                        if role == learn_from
                    ]
                )
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(texts, pa.string()), pa.array(masks, span), pa.array(rewritten)],
                ["conv_id", "formatted", "loss_spans", "rewrites_history"],
            )

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .mapInArrow(
            render_all,
            "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>,"
            " rewrites_history boolean",
        )
    )


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from texts in the default template.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, a line feed
    after either), ``loss_chars`` and ``loss_sha256`` (the unescaped text under the loss spans),
    ``formatted_chars`` and ``rewrites_history``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = parse_plain_template(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"])
                rows.append(
                    {
                        "conv_id": row["conv_id"],
                        "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                        "loss_chars": len(loss),
                        "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                        "formatted_chars": len(text),
                        "rewrites_history": row["rewrites_history"],
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long, rewrites_history boolean",
    )
