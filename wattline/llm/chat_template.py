r"""Render and parse the chat template using built-in Spark functions. ::

    <s>[SYS]system text[/SYS][INST]user text[/INST][REPLY]assistant text</s>

Any other role is rendered as ``[ROLE]name[TEXT]text[/ROLE]``. Control strings in the text are
escaped by adding a backslash after the first character, as in ``[\INST]``, even if already escaped.
This prevents turn injection, leaves all other text unchanged and makes the round trip lossless.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from wattline.functions.columns import ColumnOrName

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"
_OPENINGS, _CLOSINGS = zip(*_ROLE_MARKERS.values())
CONTROL_STRINGS = (_BOS_TOKEN, *_OPENINGS, *_CLOSINGS, _ROLE, _TEXT, _END_ROLE)


def escape(text: ColumnOrName) -> Column:
    return regexp_replace(text, _control_prefix_pattern(), r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    return regexp_replace(text, rf"({_control_prefix_pattern()})\\", "$1")


def format_turns(turns: ColumnOrName) -> Column:
    """Format each turn (``role``, ``text``) as ``opening``, escaped ``body`` and ``closing``."""

    def format_turn(turn: Column) -> Column:
        openings = _literal_map(_ROLE_MARKERS, _OPENINGS)
        closings = _literal_map(_ROLE_MARKERS, _CLOSINGS)
        custom_opening = concat(lit(_ROLE), escape(turn["role"]), lit(_TEXT))
        return struct(
            coalesce(try_element_at(openings, turn["role"]), custom_opening).alias(
                "opening"
            ),
            escape(turn["text"]).alias("body"),
            coalesce(try_element_at(closings, turn["role"]), lit(_END_ROLE)).alias(
                "closing"
            ),
        )

    return transform(turns, format_turn)


def render_turns(formatted_turns: ColumnOrName) -> Column:
    """Render the output of ``format_turns`` as a single string."""
    texts = transform(
        formatted_turns, lambda turn: concat(turn.opening, turn.body, turn.closing)
    )
    return concat(lit(_BOS_TOKEN), array_join(texts, ""))


def reply_spans(formatted_turns: ColumnOrName, skipped_turns: Column) -> Column:
    """Locate assistant replies in the ``render_turns`` output, after the first ``skipped_turns``.

    Each span has a zero-based ``start`` and a ``length``, both in code points.
    """

    def update_state(state: Column, turn: Column) -> Column:
        start = state.chars + F.length(turn.opening)
        length = F.length(turn.body)
        is_new_reply = (turn.opening == _ROLE_MARKERS[ASSISTANT][0]) & (
            state.turns >= skipped_turns
        )
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(is_new_reply, array_append(state.spans, span)).otherwise(
            state.spans
        )
        return make_state(
            state.turns + 1, start + length + F.length(turn.closing), spans
        )

    def make_state(num_turns: Column, num_chars: Column, spans: Column) -> Column:
        return struct(
            num_turns.alias("turns"), num_chars.alias("chars"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start int, length int>>")
    return aggregate(
        formatted_turns,
        make_state(lit(0), lit(len(_BOS_TOKEN)), empty_spans),
        update_state,
    ).spans


def parse_turns(text: ColumnOrName) -> Column:
    """Parse the output of ``render_turns`` back into turns (``role``, ``text``)."""
    custom_role_pattern = f"{re.escape(_ROLE)}(.*?){re.escape(_TEXT)}"
    pattern = f"(?s)(?:({_regex_alternation(_OPENINGS)})|{custom_role_pattern})(.*?)(?:{_regex_alternation([*_CLOSINGS, _END_ROLE])})"
    openings, roles, bodies = (
        regexp_extract_all(text, lit(pattern), group) for group in (1, 2, 3)
    )
    matches = arrays_zip(
        openings.alias("opening"), roles.alias("role"), bodies.alias("body")
    )

    def parse_turn(match: Column) -> Column:
        standard_role = try_element_at(
            _literal_map(_OPENINGS, _ROLE_MARKERS), match.opening
        )
        role = coalesce(standard_role, unescape(match.role))
        return struct(role.alias("role"), unescape(match.body).alias("text"))

    return transform(matches, parse_turn)


def _control_prefix_pattern() -> str:
    """Build a regex for the first character of a control string, escaped zero or more times."""
    prefixes = sorted({control[0] for control in CONTROL_STRINGS})
    suffixes = (
        [c[1:] for c in CONTROL_STRINGS if c[0] == prefix] for prefix in prefixes
    )
    return "|".join(
        rf"{re.escape(p)}(?=\\*+(?:{_regex_alternation(s)}))"
        for p, s in zip(prefixes, suffixes)
    )


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _literal_map(keys: Iterable[str], values: Iterable[str]) -> Column:
    return map_from_arrays(lit(list(keys)), lit(list(values)))
