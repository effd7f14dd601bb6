"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form its
completion, with a loss mask marking the characters to train on. Uses only Spark SQL expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

SIDES = ("chosen", "rejected")

_PART_KEY = ["pair_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. The loss mask covers only ``model_role`` turns."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    model_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self.header(turn), self.body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the span of each model turn's text and end marker in the rendered output, in zero-based code points."""

        def add_span(spans: Column, turn: Column) -> Column:
            start = coalesce(try_element_at(spans, lit(-1))["end"], lit(0)) + length(
                self.header(turn)
            )
            span = struct(
                start.alias("start"), (start + length(self.body(turn))).alias("end")
            )
            return array_append(spans, span)

        body_spans = aggregate(
            turns, array().cast("array<struct<start: int, end: int>>"), add_span
        )
        return F.filter(
            body_spans, lambda _, index: get(turns, index)["role"] == self.model_role
        )


def _collect_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Collect both sides' sorted turns per part. ``fork`` is the index of the first mismatch, or null if none."""
    turn_number = col("turn").cast("long")
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    valid_turns = turns.where(
        col("pair_id").isNotNull() & col("side").isin(*SIDES) & turn_number.isNotNull()
    ).select(
        "pair_id",
        floor(turn_number / turns_per_part).alias("part"),
        "side",
        struct(
            turn_number.alias("number"), role.alias("role"), text.alias("text")
        ).alias("turn"),
    )
    sorted_turns = (
        sort_array(collect_set(when(col("side") == side, col("turn"))))
        for side in SIDES
    )
    side_columns = [
        transform(side_turns, lambda turn: turn.dropFields("number")).alias(side)
        for side_turns, side in zip(sorted_turns, SIDES)
    ]
    first_mismatch = array_position(
        zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)), False
    )
    return (
        valid_turns.groupBy(_PART_KEY)
        .agg(*side_columns)
        .withColumn("fork", when(first_mismatch > 0, first_mismatch - 1))
    )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return ``prompt``, ``prompt_turns``, ``chosen``, ``rejected``, their loss masks and a ``status`` per pair.

    ``turns`` has the columns ``pair_id``, ``side`` (chosen or rejected), ``turn`` (a number), ``role`` and ``text``.
    The prompt plus a completion is that side's full conversation. The status is ``ok`` or the reason the pair
    is unusable for training: ``identical`` (the sides are equal), ``no_reply`` (a side has no model turn after
    they diverge) or ``no_prompt`` (they have no common prefix).

    Turns are compared by role and text. Rows are deduplicated, and ties on turn number are broken by role and
    text. A null text is treated as empty and a null role as the template's ``missing_role``. Rows without a
    pair id, valid side or turn number are dropped. To bound row size, a pair is split into a new ``part`` every
    ``turns_per_part`` turn numbers; concatenate the parts in order to get its full texts.
    """
    parts = _collect_turns(turns, template, turns_per_part)
    pair_window = Window.partitionBy("pair_id")

    def slice_completion(side: str) -> Column:
        return F.slice(side, col("prompt_turns") + 1, size(side))

    # Apply the per-pair window to the roles only, to avoid shuffling the texts again.
    first_divergent_part = F.min(when(col("fork").isNotNull(), col("part"))).over(
        pair_window
    )
    n_prompt_turns = when(col("part") > first_divergent_part, 0).otherwise(
        coalesce("fork", size("chosen"))
    )
    has_reply = [
        bool_or(array_contains(slice_completion(side), template.model_role)).over(
            pair_window
        )
        for side in SIDES
    ]
    status = (
        when(count("fork").over(pair_window) == 0, "identical")
        .when(~(has_reply[0] & has_reply[1]), "no_reply")
        .when(F.sum("prompt_turns").over(pair_window) == 0, "no_prompt")
        .otherwise("ok")
    )
    part_metadata = (
        parts.select(
            *_PART_KEY, "fork", *(col(side)["role"].alias(side) for side in SIDES)
        )
        .withColumn("prompt_turns", n_prompt_turns.cast("int"))
        .select(*_PART_KEY, "prompt_turns", status.alias("status"))
    )
    split_turns = parts.join(part_metadata, _PART_KEY).select(
        *part_metadata.columns,
        F.slice("chosen", 1, col("prompt_turns")).alias("shared"),
        *(slice_completion(side).alias(f"{side}_turns") for side in SIDES),
    )
    return split_turns.select(
        *part_metadata.columns,
        template.render(col("shared")).alias("prompt"),
        *(template.render(col(f"{side}_turns")).alias(side) for side in SIDES),
        *(template.mask(col(f"{side}_turns")).alias(f"{side}_mask") for side in SIDES),
    )
