"""Format preference pairs as training text: a shared prompt, plus chosen and rejected completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.frames import materialize
from tilewright.operators.groups import union_tagged, with_group_summary
from tilewright.operators.joins import enrich
from tilewright.operators.ordering import number_rows

TURNS_PER_PART = 256
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. The loss covers a trained role's text and ``turn_end``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.turn_start), turn["role"], F.lit(self.role_end))

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` turns as a single string."""
        suffix = F.lit(self.turn_end + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._head(turn), turn["text"], suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the ``(start, end)`` spans of the rendered text to train on, in code points with ``end`` exclusive."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + F.length(self._head(turn))
            end = start + F.length(turn["text"]) + len(self.turn_end)
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                turn["role"].isin(*self.trained_roles), extended_spans
            ).otherwise(acc["spans"])
            return F.struct(
                (end + len(self.separator)).alias("at"), spans.alias("spans")
            )

        initial_state = F.expr(
            "struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
        )
        return F.aggregate(turns, initial_state, accumulate_spans)["spans"]


CHATML = ChatTemplate()


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect the ordered chosen and rejected turns per conversation and part, with their common prefix length."""
    sorted_turns_sql = "sort_array(collect_list(struct(turn IS NULL, turn, role, text)) FILTER (WHERE side = '{}'))".format
    projection_sql = "t -> struct(t.role AS role, t.text AS text)"
    side_aggs = (
        F.expr(f"transform({sorted_turns_sql(side)}, {projection_sql}) AS {side}")
        for side in _SIDES
    )
    first_mismatch_sql = "array_position(array_append(zip_with(chosen, rejected, (c, r) -> c <=> r), false), false)"
    return (
        turns.groupBy("conv_id", "part")
        .agg(*side_aggs)
        .withColumn("n_common", F.expr(f"int({first_mismatch_sql}) - 1"))
    )


def _align_turns_in_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Apply ``_align_turns`` to long conversations in parts, zeroing ``n_common`` after the first divergent part."""
    numbered = number_rows(
        turns,
        [F.asc_nulls_last("turn"), "role", "text"],
        "number",
        within=["conv_id", "side"],
    )
    parts = materialize(
        _align_turns(
            numbered.withColumn("part", F.expr(f"number DIV {turns_per_part}"))
        )
    )
    first_divergent_part = F.expr("min(part) FILTER (WHERE chosen <> rejected) AS fork")
    with_divergence = with_group_summary(
        parts, ["conv_id"], first_divergent_part, spread_by=["part"]
    )
    return with_divergence.withColumn(
        "n_common", F.expr("if(part > fork, 0, n_common)")
    ).drop("fork")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair conversations from two ``(conv_id, turn, role, text)`` tables by id and render a prompt and two completions.

    Each output row has ``conv_id``, ``part``, ``n_prompt_turns``, the ``prompt`` (the longest common prefix of turns),
    the ``chosen`` and ``rejected`` completions, and their loss masks ``chosen_mask`` and ``rejected_mask``. The prompt
    is excluded from the loss. A pair produces one row, part 0, unless either side exceeds ``turns_per_part`` turns.
    Longer pairs are split without truncation: concatenate each text column in part order to recover the full text.

    Turns are ordered by ``turn`` (nulls last), then by role and text, and are compared by role and text only. A null
    role or text is treated as an empty string, duplicate rows are kept as separate turns, and id matching is null-safe.
    Identical sides produce empty completions; a missing side produces an empty prompt. Other columns are ignored, and
    empty inputs return no rows.
    """
    columns = (
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turns = union_tagged(
        {side: df.selectExpr(*columns) for side, df in zip(_SIDES, (chosen, rejected))},
        "side",
    )
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_convs = materialize(
        turn_counts.filter(F.col("count") > turns_per_part)
        .selectExpr("conv_id", "true AS is_long")
        .distinct()
    )
    flagged_turns = enrich(turns, long_convs, ["conv_id"])
    parts = _align_turns(
        flagged_turns.filter("is_long IS NULL").withColumn("part", F.expr("0L"))
    )
    if not long_convs.isEmpty():
        parts = parts.unionByName(
            _align_turns_in_parts(flagged_turns.filter("is_long"), turns_per_part)
        )
    completions = {
        side: F.expr(f"slice({side}, n_common + 1, size({side}))") for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        F.col("n_common").alias("n_prompt_turns"),
        template.render(F.expr("slice(chosen, 1, n_common)")).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
