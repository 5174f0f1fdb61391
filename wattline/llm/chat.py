"""Split conversations into training windows that fit a token budget.

Windows are spans of whole turns, selected using prefix sums of token counts. Each window starts
with the conversation's system turn and repeats some recent history. Its loss mask covers only
the assistant replies that are new in that window, so each reply is trained on exactly once.

Only built-in Spark functions are used. A task holds one *section* (a bounded number of turns) at
a time, so even a conversation with billions of turns is distributed across the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from wattline.functions.columns import ColumnOrName
from wattline.llm.chat_template import SYSTEM, format_turns, render_turns, reply_spans
from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed

_MARKER_TOKENS = 2
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
# Reasons for including a turn in a section, in sort order.
_PINNED, _HISTORY, _OWN = range(3)


@dataclass(frozen=True)
class WindowConfig:
    """Per-window token budget, with token and turn limits for repeated history.

    A new window also starts after every ``section_turns`` turns.
    """

    tokens: int = 1_024
    history_tokens: int = 256
    history_turns: int = 4
    section_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be below section_turns")


def estimate_token_count(text: ColumnOrName) -> Column:
    """Estimate the token count as one per symbol and one per six letters or digits of a word."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,6}|\S"))


def build_training_windows(
    turns: DataFrame,
    config: WindowConfig = WindowConfig(),
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tokens`` is the token count of each text and defaults to ``estimate_token_count``. Role
    markers add two tokens per turn. The output columns are ``conv_id``, ``first_turn`` (zero-based
    position of the first new turn), ``text``, ``loss_spans``, ``repeated_turns`` (number of leading
    turns seen in earlier windows), ``n_tokens``, ``over_budget`` and ``is_last``. Turns are never
    split: one that doesn't fit with the system turn gets its own window, flagged ``over_budget``.

    Rows are ordered by turn (nulls last), role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    A system turn is pinned to every window only if it is the conversation's first turn.
    """
    token_count = estimate_token_count("text") if tokens is None else tokens
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (coalesce(token_count, lit(0)).cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    windows = _split_into_windows(
        _split_into_sections(normalized, config), config
    ).withColumn("marked", format_turns("turns"))
    return windows.select(
        "conversation.conv_id",
        "first_turn",
        render_turns("marked").alias("text"),
        reply_spans("marked", col("repeated_turns")).alias("loss_spans"),
        "repeated_turns",
        "n_tokens",
        (col("n_tokens") > config.tokens).alias("over_budget"),
        "is_last",
    )


def _split_into_sections(turns: DataFrame, config: WindowConfig) -> DataFrame:
    """Collect the sorted ``turns`` of each ``section``, preceded by its system turn and history."""
    section_size = config.section_turns
    position = col("position")
    turn_count = col("count")
    conv_lengths = turns.groupBy("conversation").count()
    long_conv_lookup = LookupTable(
        conv_lengths.filter(turn_count > section_size), ["conversation"]
    )
    short_convs = long_conv_lookup.join_to(turns).filter(turn_count.isNull())
    long_convs = _with_positions(long_conv_lookup.join_to(turns, "inner"))
    own_section = floor(position / section_size)
    last_section = coalesce(floor((turn_count - 1) / section_size), lit(0))

    def assign_section(df: DataFrame, section: Column, reason: int) -> DataFrame:
        turn = struct(lit(reason).alias("reason"), *_TURN_SORT_COLUMNS, "tokens")
        return df.select(
            "conversation",
            section.alias("section"),
            last_section.alias("last"),
            turn.alias("placed"),
        )

    is_history = (position % section_size >= section_size - config.history_turns) & (
        own_section < last_section
    )
    is_system = (position == 0) & (col("role") == SYSTEM)
    return (
        assign_section(short_convs, lit(0), _OWN)
        .union(assign_section(long_convs, own_section, _OWN))
        .union(assign_section(long_convs.filter(is_history), own_section + 1, _HISTORY))
        .union(
            assign_section(
                long_convs.filter(is_system),
                explode(sequence(lit(1), last_section)),
                _PINNED,
            )
        )
        .groupBy("conversation", "section", "last")
        .agg(sort_array(collect_list("placed")).alias("turns"))
    )


def _with_positions(turns: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` per conversation, using sorted range partitions and offsets.

    The input partition id is the last sort key, so even duplicate rows are spread across ranges.
    """
    sort_columns = ("conversation", *_TURN_SORT_COLUMNS, "origin")
    partitioned = checkpointed(
        turns.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy("conversation").orderBy("range")
    offset = F.sum("rows").over(cumulative_window) - col("rows") - col("first")
    partition_offsets = (
        partitioned.groupBy("conversation", "range")
        .agg(count("*").alias("rows"), F.min("serial").alias("first"))
        .select("conversation", "range", offset.alias("shift"))
    )
    with_offsets = LookupTable(partition_offsets, ["conversation", "range"]).join_to(
        partitioned
    )
    return with_offsets.withColumn("position", col("serial") + col("shift"))


def _split_into_windows(sections: DataFrame, config: WindowConfig) -> DataFrame:
    """Return one row per window with its ``turns``. Indices are zero-based within the section."""
    turns, prefix_sums, num_pinned, num_context = map(
        col, ("turns", "sums", "pinned", "borrowed")
    )
    is_first_section = col("section") == 0
    has_system = (turns[0].reason == _PINNED) | (
        is_first_section & (turns[0].role == SYSTEM)
    )
    with_counts = sections.withColumns(
        {
            "sums": _prefix_sums(turns["tokens"]),
            "pinned": has_system.cast("int"),
            "borrowed": size(F.filter(turns, lambda turn: turn.reason != _OWN)),
        }
    )
    with_spans = with_counts.select(
        "*", posexplode_outer(_compute_window_bounds(config)).alias("number", "span")
    )

    history_start, start, end = (
        col("span")[name] for name in ("history", "start", "end")
    )
    is_continuation = ~is_first_section | (col("number") > 0)
    position = col("section") * config.section_turns + start - num_context
    window_turns = concat(
        F.slice(turns, 1, num_pinned),
        F.slice(turns, history_start + 1, end - history_start),
    )
    return with_spans.select(
        "conversation",
        when(is_continuation, position).otherwise(0).alias("first_turn"),
        window_turns.alias("turns"),
        when(is_continuation, num_pinned + start - history_start)
        .otherwise(0)
        .alias("repeated_turns"),
        (prefix_sums[num_pinned] + prefix_sums[end] - prefix_sums[history_start]).alias(
            "n_tokens"
        ),
        ((col("section") == col("last")) & (end == size(turns))).alias("is_last"),
    )


def _compute_window_bounds(config: WindowConfig) -> Column:
    """Compute each window's first repeated turn ``history``, first new turn ``start`` and ``end``.

    Windows are filled greedily. Each subsequent window repeats as much history as the limits
    allow while leaving room for its first new turn.
    """
    prefix_sums = col("sums")
    num_pinned = col("pinned")
    num_turns = size("turns")
    available_tokens = config.tokens - prefix_sums[num_pinned]

    def make_span(history_start: Column, start: Column, end: Column) -> Column:
        return struct(
            history_start.alias("history"), start.alias("start"), end.alias("end")
        )

    def open_window(start: Column) -> Column:
        end = least(start + 1, num_turns)
        min_prefix_sum = greatest(
            prefix_sums[start] - config.history_tokens,
            prefix_sums[end] - available_tokens,
        )
        candidates = sequence(greatest(num_pinned, start - config.history_turns), start)
        history_start = array_min(
            F.filter(candidates, lambda i: prefix_sums[i] >= min_prefix_sum)
        )
        return make_span(coalesce(history_start, start), start, end)

    def add_turn(spans: Column, i: Column) -> Column:
        current = element_at(spans, -1)
        closed = F.slice(spans, 1, size(spans) - 1)
        extended = array_append(
            closed, make_span(current.history, current.start, i + 1)
        )
        fits = prefix_sums[i + 1] - prefix_sums[current.history] <= available_tokens
        return when(fits, extended).otherwise(array_append(spans, open_window(i)))

    first_index = greatest(num_pinned, "borrowed")
    remaining_indices = F.filter(
        sequence(lit(0), num_turns - 1), lambda i: i > first_index
    )
    return aggregate(remaining_indices, array(open_window(first_index)), add_turn)


def _prefix_sums(values: Column) -> Column:
    """Return the sums of the first 0, 1, ..., n values."""

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    return aggregate(values, array(lit(0).cast("long")), append_sum)
