"""Pack conversations into training windows within a token budget, using only built-in DataFrame functions.

Prefix sums of token counts determine spans of whole turns. Each window after the first starts with the
conversation's system turn and a limited history. These repeated turns are excluded from the loss, so each
assistant message is a training target exactly once.

Turns are serialized as ``<turn>role<text>text</turn>``. Roles and texts are escaped by inserting a backslash
after every backslash and after the ``<`` of every marker, so content cannot be parsed as a turn delimiter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from martworks.llm.documents import text_or_empty
from martworks.operators.ordered import OrderedRows, running_min, running_sum

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"
MARKER_TOKENS = 3
# Collect turns in chunks ("chapters") of at most this many budgets, so no task holds an entire long conversation.
_BUDGETS_PER_CHAPTER = 32
_ORDER = ("unnumbered", "turn", "role", "text")


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=/?turn>|text>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def words_and_signs(text: Column) -> Column:
    """Count tokens without a vocabulary: one per alphanumeric run and one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]+|\S"))


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = words_and_signs,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of at most ``budget`` tokens.

    Returns one row per window with ``conv_id``; ``first_turn``, the zero-based position of the first new turn;
    ``repeated_turns``, the number of context turns before it (the opening turn if its role is ``system``, plus up
    to ``history`` tokens of other turns); ``n_tokens``; ``text``; and ``loss_spans``, which locate the new
    assistant messages by zero-based code point offset.

    Turns are never split: a turn that does not fit alongside the system turn gets an over-budget window. Null
    roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation, and duplicate rows
    are kept as separate turns. Null turn numbers sort last, and ties are broken by role and text.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    chapter_tokens = _BUDGETS_PER_CHAPTER * budget
    # Replicate turns near the end of a chapter into the next one so they are available as history.
    chapter_ids_sql = f"sequence(turn.start div {chapter_tokens}, (turn.start + {history}) div {chapter_tokens})"
    chapters = (
        _with_prefix_sums(turns, count_tokens)
        .withColumn("chapter", explode(expr(chapter_ids_sql)))
        .groupBy("conv_id", "chapter")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.max("system").alias("system"),
        )
    )
    spans = chapters.withColumn(
        "spans", _window_spans(col("chapter") * chapter_tokens, budget, history)
    )
    windows = spans.selectExpr(
        "conv_id",
        """inline(transform(spans, w -> struct(
            concat(filter(array(system), t -> t.start < w.start),
                   filter(turns, t -> t.start >= w.shown_from AND t.start < w.start)) AS repeated,
            filter(turns, t -> t.start = w.start OR t.start > w.start AND t.end <= w.limit) AS fresh)))""",
    )
    return windows.selectExpr(
        "conv_id",
        "fresh[0].position AS first_turn",
        "size(repeated) AS repeated_turns",
        "aggregate(concat(repeated, fresh), 0L, (total, t) -> total + t.end - t.start) AS n_tokens",
        f"array_join(transform(concat(repeated, fresh), t -> concat(t.head, t.body, '{TURN_END}')), '') AS text",
        f"""aggregate(
            concat(repeated, fresh),
            struct(0 AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans),
            (so_far, t) -> struct(
                so_far.at + length(t.head) + length(t.body) + {len(TURN_END)} AS at,
                if(t.is_target AND t.position >= fresh[0].position,
                   array_append(so_far.spans, struct(so_far.at + length(t.head) AS start, length(t.body) AS length)),
                   so_far.spans) AS spans),
            so_far -> so_far.spans) AS loss_spans""",
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add ``new_turns`` and ``targets`` columns, parsed from each window's text and loss mask."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    raw_turns = F.filter(
        split("text", TURN_END),
        lambda turn, idx: (idx >= col("repeated_turns")) & (turn != ""),
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(substr("text", span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {"new_turns": transform(raw_turns, parse_turn), "targets": targets}
    )


def transcript_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation SHA-256 digests of the windows' turns and targets, for auditing.

    Each turn is hashed as its role and text, each followed by a newline. Hashing requires the full input,
    so unlike ``format_windows`` this collects each conversation into a single row.
    """
    transcript = transform(
        "new_turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    part = struct("first_turn", transcript.alias("turns"), "targets")
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(part)).alias("parts"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .withColumns(
            {
                "turns": flatten("parts.turns"),
                "targets": array_join(flatten("parts.targets"), ""),
            }
        )
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join("turns", ""), 256).alias("turns_sha256"),
        length("targets").cast("long").alias("loss_chars"),
        sha2("targets", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_prefix_sums(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each serialized ``turn`` with its token offsets in the conversation, plus the ``system`` turn."""
    role = coalesce(col("role").cast("string"), lit(""))
    text = text_or_empty()
    token_count = (
        count_tokens(escape(role)) + count_tokens(escape(text)) + MARKER_TOKENS
    )
    columns = {
        "unnumbered": isnull("turn"),
        "role": role,
        "text": text,
        "tokens": token_count,
    }
    df = turns.select(
        "conv_id", "turn", *(column.alias(name) for name, column in columns.items())
    )
    raw_turn = struct(*_ORDER, "tokens")
    aggs = {
        "position": running_sum(lit(1)),
        "start": running_sum(col("tokens")),
        "opening": running_min(raw_turn),
    }
    with_offsets = (
        OrderedRows.of(df, ["conv_id"], _ORDER)
        .with_running(aggs)
        .rows()
        .fillna(0, ["position", "start"])
    )

    def serialize_turn(row: Column, position: Column, start: Column) -> Column:
        return struct(
            position.alias("position"),
            start.alias("start"),
            (start + row["tokens"]).alias("end"),
            (row["role"] == "assistant").alias("is_target"),
            concat(lit(TURN_START), escape(row["role"]), lit(TEXT_START)).alias("head"),
            escape(row["text"]).alias("body"),
        )

    zero = lit(0).cast("long")
    system_turn = when(
        col("opening.role") == "system", serialize_turn(col("opening"), zero, zero)
    )
    turn = serialize_turn(raw_turn, col("position"), col("start"))
    return with_offsets.select(
        "conv_id", turn.alias("turn"), system_turn.alias("system")
    )


def _window_spans(chapter_start: Column, budget: int, history: int) -> Column:
    """Compute token offsets for each window in a chapter: history start, first new turn start, and maximum end."""
    system_end = coalesce("system.end", lit(0))

    def start_window(turn: Column) -> Column:
        capacity = budget - least(system_end, turn["start"])
        min_start = least(
            turn["start"],
            greatest(turn["start"] - history, turn["end"] - capacity, system_end),
        )
        history_start = array_min(
            F.filter("turns.start", lambda start: start >= min_start)
        )
        limit = history_start + capacity
        return struct(
            history_start.alias("shown_from"),
            turn["start"].alias("start"),
            limit.alias("limit"),
        )

    def add_turn(acc: Column, turn: Column) -> Column:
        fits = turn["end"] <= try_element_at(acc, lit(-1))["limit"]
        return when(fits | (turn["start"] < chapter_start), acc).otherwise(
            array_append(acc, start_window(turn))
        )

    return aggregate(
        "turns",
        array().cast("array<struct<shown_from: long, start: long, limit: long>>"),
        add_turn,
    )
