"""Format conversations as training windows that fit a token budget, with built-in functions only.

Prefix sums of the turns' tokens lay every conversation over a grid. The turns that start in one
cell of the grid form a window, unless the last of them reaches so far that it needs one of its own.
Each later window opens with the system turn and a limited history of whole turns. Only the
assistant texts that a window shows for the first time are under its loss mask.

A conversation of ordinary size is shuffled once and formatted where it lands. A larger one gets its
prefix sums in slices and is shuffled again by cell, so that no task holds all of it.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.tasks import broadcast_if_small
from playtally.operators.joins import join_null_safe, union_by_name
from playtally.operators.ordered import before, overall, with_window_measures
from playtally.sources.workspace import materialize

SYSTEM, ASSISTANT = "system", "assistant"

_ESCAPE = "\\"
_MARKERS_PER_TURN = 3
_TURNS_PER_SLICE = 1024
_ROW_OVERHEAD_BYTES = 64
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    These markers and the ``reserved`` strings never occur inside a role or a text: a backslash is
    put after their first character, and backslashes are doubled.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        openers = {control[:1] for control in controls}
        for control in controls:
            extended = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or _ESCAPE in control
                or openers & set(control[1:])
                or extended
            ):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or can overlap another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not appear in a text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        for control in (_ESCAPE, *self.controls):
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """The exact inverse of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, text: Column) -> Column:
        """Formatted text as an array of its turns' ``role`` and ``text``."""

        def turn(body: Column) -> Column:
            role, said = (
                F.substring_index(body, self.text_start, side) for side in (1, -1)
            )
            role = F.substr(role, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(said).alias("text")
            )

        bodies = F.array_remove(F.split(text, re.escape(self.turn_end)), "")
        return F.transform(bodies, turn)


def estimated_tokens(text: Column) -> Column:
    """Roughly what a subword tokenizer yields: four letters or digits, or one other sign, each."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]{1,4}|\S"))


def _count_turn_tokens(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    tokens = (
        F.greatest(count_tokens(role) + count_tokens(text), F.lit(0))
        + _MARKERS_PER_TURN
    )
    return conversations.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        tokens.cast("long").alias("tokens"),
    )


def _with_prefix_sums(
    turns: DataFrame, max_unsliced_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Ordinary and large conversations, with ``earlier`` and ``total`` tokens and ``opening``."""
    size = F.sum(F.octet_length("role") + F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    sizes = turns.groupBy("conv_id").agg(size.alias("bytes"))
    large_ids = broadcast_if_small(
        materialize(sizes.filter(F.col("bytes") > max_unsliced_bytes))
    )
    ordinary, large = (
        join_null_safe(turns, large_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    tokens = F.col("tokens")
    is_system = F.col("role") == SYSTEM
    opening = F.struct(
        "unnumbered",
        "turn",
        "role",
        F.when(is_system, F.col("text")).alias("text"),
        F.when(is_system, tokens).otherwise(0).alias("tokens"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_once = ordinary.select(
        "*",
        F.sum(tokens)
        .over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
        F.sum(tokens).over(whole).alias("total"),
        F.min(opening).over(whole).alias("opening"),
    )
    in_slices = with_window_measures(
        large,
        ["conv_id"],
        _TURN_ORDER,
        [F.col("unnumbered"), F.floor(F.col("turn") / _TURNS_PER_SLICE)],
        earlier=before(F.sum, tokens),
        total=overall(F.sum, tokens),
        opening=overall(F.min, opening),
    )
    return at_once, in_slices


def _render_turns(summed: DataFrame, template: ChatTemplate) -> DataFrame:
    """Each turn with its place on the token axis, where 0 is the end of the system turn."""

    def head(role: Column) -> Column:
        return F.concat(F.lit(template.turn_start), role, F.lit(template.text_start))

    start = F.coalesce("earlier", F.lit(0)) - F.col("opening.tokens")
    system = [
        head(F.lit(SYSTEM)),
        template.escape(F.col("opening.text")),
        F.lit(template.turn_end),
    ]
    return summed.select(
        "conv_id",
        start.alias("start"),
        (start + F.col("tokens")).alias("end"),
        (F.col("total") - F.col("opening.tokens")).alias("total"),
        (F.col("role") == ASSISTANT).alias("is_target"),
        head(template.escape(F.col("role"))).alias("head"),
        template.escape(F.col("text")).alias("body"),
        F.coalesce(F.concat(*system), F.lit("")).alias("system"),
        F.col("opening.tokens").alias("system_tokens"),
    )


def _build_windows(turns: DataFrame, max_tokens: int, history_tokens: int) -> DataFrame:
    """One row per ``window`` with the turns that it shows, apart from a repeated system turn."""
    room = F.greatest(max_tokens - F.col("system_tokens"), F.lit(1))
    history = F.least(F.lit(history_tokens), F.floor(room / 2))
    stride = room - history
    last_cell = F.greatest(F.ceil((F.col("total") - room) / stride), F.lit(0))
    cell = F.least(F.floor(F.greatest("start", F.lit(0)) / stride), last_cell)
    overhangs = (F.col("start") > 0) & (F.col("end") > cell * stride + room)
    may_be_repeated = (cell < last_cell) & (
        F.col("start") + history >= (cell + 1) * stride
    )
    is_own = F.col("cell") == F.shiftright("window", 1)
    turn = F.struct("start", "end", "window", "is_target", "head", "body")
    cells = (
        turns.withColumn("window", 2 * cell + overhangs.cast("int"))
        .withColumn(
            "cell", F.explode(F.sequence(cell, cell + may_be_repeated.cast("int")))
        )
        .groupBy("conv_id", "cell")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.collect_set(F.when(is_own, F.col("window"))).alias("windows"),
            *(
                F.any_value(name).alias(name)
                for name in ("system", "system_tokens", "total")
            ),
        )
    )
    new = F.filter("turns", lambda turn: turn["window"] == F.col("window"))
    earliest = F.greatest(
        F.array_min(new["start"]) - history, F.array_max(new["end"]) - room, F.lit(0)
    )

    def is_shown(turn: Column) -> Column:
        is_history = (turn["window"] < F.col("window")) & (
            turn["start"] >= F.col("earliest")
        )
        return is_history | (turn["window"] == F.col("window"))

    return (
        cells.withColumn("window", F.explode("windows"))
        .withColumns({"earliest": earliest, "n_new_turns": F.size(new)})
        .withColumn("turns", F.filter("turns", is_shown))
    )


def format_conversations(
    conversations: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    loss_on_turn_end: bool = False,
    max_unsliced_bytes: int = 1 << 16,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows.

    A window has ``conv_id``, an ascending ``window`` number, its ``text``, the ``loss_spans`` in it
    (``start`` from 0 and ``length``, in code points), ``n_new_turns``, which are its last ones,
    ``n_tokens``, ``over_budget``, and ``is_whole`` if it shows the entire conversation. No turn is
    ever cut: one that doesn't fit beside the system turn gets a window of its own, which is over
    budget. History takes at most half of a window. ``max_unsliced_bytes``, the size above which a
    conversation is spread over tasks, changes only the work and never the result.

    The system turn is a conversation's first turn if its role is ``system``. A null role or text is
    empty, a null ``turn`` comes last, and null ids form one conversation. Rows with the same
    ``turn`` are all kept, in order of role and text. Other columns are ignored, and an empty table
    has no windows.
    """
    if max_tokens < 1 or history_tokens < 0:
        raise ValueError("max_tokens must be positive and history_tokens not negative")
    by_size = _with_prefix_sums(
        _count_turn_tokens(conversations, count_tokens), max_unsliced_bytes
    )
    rendered = (_render_turns(turns, template) for turns in by_size)
    windows = union_by_name(
        *(_build_windows(turns, max_tokens, history_tokens) for turns in rendered)
    )
    is_later = F.col("window") > 0
    system = F.when(is_later, F.col("system")).otherwise("")
    n_tokens = (
        F.when(is_later, F.col("system_tokens")).otherwise(0)
        + F.array_max("turns.end")
        - F.array_min("turns.start")
    )

    def advance(seen: Column, turn: Column) -> Column:
        start = seen["offset"] + F.length(turn["head"])
        length = F.length(turn["body"])
        masked = length + len(template.turn_end) * loss_on_turn_end
        span = F.struct(start.alias("start"), masked.alias("length"))
        is_new_target = turn["is_target"] & (turn["window"] == F.col("window"))
        spans = F.when(is_new_target, F.array_append(seen["spans"], span)).otherwise(
            seen["spans"]
        )
        offset = start + length + len(template.turn_end)
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    no_spans = F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    walk = F.aggregate(
        "turns", F.struct(F.length(system).alias("offset"), no_spans), advance
    )
    closing = F.lit(template.turn_end)
    shown = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], closing)
    )
    return windows.select(
        "conv_id",
        "window",
        F.concat(system, F.array_join(shown, "")).alias("text"),
        walk["spans"].alias("loss_spans"),
        "n_new_turns",
        n_tokens.alias("n_tokens"),
        (n_tokens > max_tokens).alias("over_budget"),
        (~is_later & (F.array_max("turns.end") == F.col("total"))).alias("is_whole"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add what the formatted text says: its ``new_turns`` and the unescaped ``loss_text``."""
    count = F.col("n_new_turns")
    masked = F.transform(
        "loss_spans", lambda span: F.substr("text", span["start"] + 1, span["length"])
    )
    return windows.withColumns(
        {
            "new_turns": F.slice(template.parse(F.col("text")), -count, count),
            "loss_text": template.unescape(F.array_join(masked, "")),
        }
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of the turns and the loss text that read back.

    They show that formatting lost and repeated nothing. SHA-256 can't be put together from parts,
    so this audit, unlike the formatting, needs each conversation to fit into one row. Only those
    of several windows are shuffled for it; the others are digested where they are.
    """
    newline = F.lit("\n")
    lines = F.transform(
        "new_turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )

    def digest(text: str) -> Column:
        in_place = F.max(F.when(F.col("is_whole"), F.sha2(text, 256)))
        parts = F.collect_list(F.when(~F.col("is_whole"), F.struct("window", text)))
        return F.coalesce(
            in_place, F.sha2(F.array_join(F.sort_array(parts)[text], ""), 256)
        )

    return (
        parse_windows(windows, template)
        .withColumn("transcript", F.array_join(lines, ""))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("new_turns")).alias("n_turns"),
            digest("transcript").alias("turns_sha256"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            digest("loss_text").alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
