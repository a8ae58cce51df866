r"""Format conversations as training text that is verified to parse back to the same turns.

The grammar, with :data:`ROLE_LABELS` as the standard labels::

    conversation = turn*
    turn         = "### " label ": " content "</turn>" "\n"

A backslash escapes the next character, and unescaped ``###`` is not allowed in content. Each turn
is first rendered without escaping, then parsed and compared with its source. Escape rules are added
one at a time until the two match. This leaves ordinary text unchanged and prevents content from
closing its own turn or impersonating another role.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    when,
)

from opslens.llm.frames import map_rows

ROLE_LABELS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
TRAINED_ROLE = "assistant"
MAX_REPARTITIONED_CONVERSATIONS = 10_000

_LABEL_TO_ROLE = {label: role for role, label in ROLE_LABELS.items()}
_OPEN, _SEPARATOR, _CLOSE = "### ", ": ", "</turn>\n"
_LABEL_TOKEN = re.compile(r"\\.|: |###|</turn>", re.DOTALL)
_CONTENT_TOKEN = re.compile(r"\\.|###|</turn>\n?", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

# Positions where an escaping backslash is inserted, in the order the rules are tried.
_CONTENT_CONFLICTS = [
    re.compile(pattern) for pattern in (r"(?=\\)", "(?=</turn>)", "(?=###)")
]
_LABEL_CONFLICT = re.compile(rf"(?=: )|^(?=(?:{'|'.join(_LABEL_TO_ROLE)})\Z)")

_FORMATTED_SCHEMA = """
    conv_id long, section long, part long, text string,
    loss_spans array<struct<start: long, end: long>>
"""
_DIGESTS_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long
"""


class Turn(NamedTuple):
    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text does not follow the chat grammar."""


def parse_chat(text: str) -> Iterator[tuple[Turn, tuple[int, int]]]:
    """Yield each turn with the half-open span of its content in ``text``."""
    position = 0
    while position < len(text):
        if not text.startswith(_OPEN, position):
            raise ChatSyntaxError(f"expected {_OPEN!r} at {position}")
        label, start = _parse_field(
            text, position + len(_OPEN), _LABEL_TOKEN, _SEPARATOR
        )
        content, position = _parse_field(text, start, _CONTENT_TOKEN, _CLOSE)
        role = _LABEL_TO_ROLE.get(label) or unescape(label)
        yield Turn(role, unescape(content)), (start, start + len(content))


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"\1", content)


def render_turn(turn: Turn) -> str:
    """Render ``turn`` with the least escaping needed to parse back to the same turn."""
    for label, content in _iter_escape_candidates(
        ROLE_LABELS.get(turn.role, turn.role), turn.text
    ):
        rendered = f"{_OPEN}{label}{_SEPARATOR}{content}{_CLOSE}"
        try:
            if [parsed for parsed, _ in parse_chat(rendered)] == [turn]:
                return rendered
        except ChatSyntaxError:
            continue
    raise ChatSyntaxError(
        f"a turn of role {turn.role!r} does not survive the round trip"
    )


def format_conversations(
    turns: DataFrame, *, max_part_chars: int = 1 << 20, section_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``, the code point ranges
    of the assistant's content. A conversation normally produces one row with a null section. To
    limit memory use, a new part starts at the first turn after ``max_part_chars``. To limit skew, a
    conversation with a large share of all rows is repartitioned into sections of ``section_turns``
    turn numbers. Concatenate a split conversation's rows by section and part to get its full text.

    Turns are ordered by ``turn`` with nulls last, then by role and text. A null role or text is
    treated as empty, duplicate rows are kept as repeated turns, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    texts = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name) for name in Turn._fields
    ]
    rows = turns.select(col("conv_id").cast("long"), "turn", *texts)
    # Fewer than MAX_REPARTITIONED_CONVERSATIONS can exceed this cutoff, which bounds the broadcast.
    cutoff = max(section_turns, rows.count() / MAX_REPARTITIONED_CONVERSATIONS)
    skewed = (
        rows.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > cutoff)
    )
    section = expr(f"coalesce(turn div {section_turns:d}, {2**63 - 1})")
    ordered = (
        rows.join(broadcast(skewed), expr("conv_id <=> long_id"), "left")
        .withColumn("section", when(col("count").isNotNull(), section))
        .select("conv_id", "section", "turn", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_rows(
        ordered, partial(_format_sections, max_chars=max_part_chars), _FORMATTED_SCHEMA
    )


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute digests per conversation.

    ``turns_sha256`` hashes role, line feed, text, line feed for each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is
    sequential, so all parts of a long conversation stream through one task.
    """
    split_rows = formatted.filter("section IS NOT NULL").repartition("conv_id")
    ordered = split_rows.sortWithinPartitions("conv_id", "section", "part")
    unsplit = formatted.filter("section IS NULL")
    return map_rows(unsplit, _compute_digests, _DIGESTS_SCHEMA).union(
        map_rows(ordered, _compute_digests, _DIGESTS_SCHEMA)
    )


def _parse_field(
    text: str, start: int, pattern: re.Pattern, terminator: str
) -> tuple[str, int]:
    """Return the text before the first unescaped token, and the offset just after that token.

    Raises :class:`ChatSyntaxError` unless that token is ``terminator``.
    """
    for token in pattern.finditer(text, start):
        if token[0] == terminator:
            return text[start : token.start()], token.end()
        if not token[0].startswith("\\"):
            raise ChatSyntaxError(f"unexpected {token[0]!r} at {token.start()}")
    raise ChatSyntaxError(f"no {terminator!r} after {start}")


def _iter_escape_candidates(label: str, content: str) -> Iterator[tuple[str, str]]:
    yield label, content
    for pattern in _CONTENT_CONFLICTS:
        label = pattern.sub(r"\\", label)
        content = pattern.sub(r"\\", content)
        yield label, content
    yield _LABEL_CONFLICT.sub(r"\\", label), content


def _format_sections(rows: Iterator[tuple], max_chars: int) -> Iterator[tuple]:
    for (conv_id, section), section_rows in groupby(rows, key=lambda row: row[:2]):
        parts = _split_into_parts((Turn(*row[-2:]) for row in section_rows), max_chars)
        for part_index, (turns, is_last) in enumerate(parts):
            if section is None and not is_last:
                section = 0
            text = "".join(map(render_turn, turns))
            parsed_turns, spans = zip(*parse_chat(text))
            if list(parsed_turns) != turns:
                raise ChatSyntaxError(
                    f"conversation {conv_id} does not survive the round trip"
                )
            loss_spans = [
                span for turn, span in zip(turns, spans) if turn.role == TRAINED_ROLE
            ]
            yield conv_id, section, part_index, text, loss_spans


def _split_into_parts(
    turns: Iterable[Turn], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    part, size = [], 0
    for turn in turns:
        if size >= max_chars:
            yield part, False
            part, size = [], 0
        part.append(turn)
        size += sum(map(len, (_OPEN, turn.role, _SEPARATOR, turn.text, _CLOSE)))
    yield part, True


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, key=lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for *_, text, spans in parts:
            n_chars += len(text)
            for turn, _ in parse_chat(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars
