"""Format conversation pairs for preference training as one shared prompt and two completions with loss masks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
)
from tillhouse.llm.rows import quoted_col
from tillhouse.llm.tasks import make_arrow_udf
from tillhouse.llm.tokenizing import LibraryEncoder
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.skew import find_hot_keys
from tillhouse.operators.tables import project, union_all

SIDES = ("chosen", "rejected")
SECTIONS = ("prompt", *SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start + role + after_role + text + end``.

    Only the text and ``end`` of turns with a role in ``trained_roles`` contribute to the loss.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def segments(self, turns: Column) -> Column:
        """Render each turn as a header segment and a body segment, both structs of ``text`` and ``trained``."""

        def make_segment(trained: Column, *parts: Column) -> Column:
            return struct(concat(*parts).alias("text"), trained.alias("trained"))

        def render_turn(turn: Column) -> Column:
            header = make_segment(
                lit(False), lit(self.start), turn.role, lit(self.after_role)
            )
            return array(
                header,
                make_segment(
                    turn.role.isin(*self.trained_roles), turn.text, lit(self.end)
                ),
            )

        return flatten(transform(turns, render_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    id_column: str = "conv_id",
) -> DataFrame:
    """Pair two tables of ``turn``, ``role`` and ``text`` by id, and split each pair at the first differing turn.

    The longest common prefix of turns, compared by role and text, is rendered and tokenized once as the prompt.
    The result has one row per pair:

    - ``pair_id`` and ``shared_turns``: the id and the length of the common prefix.
    - ``prompt``, ``chosen`` and ``rejected``: rendered text. The prompt plus a completion is a full conversation.
    - ``prompt_ids``, ``chosen_ids`` and ``rejected_ids``: token ids. Role headers and texts are tokenized separately,
      so no token crosses a mask boundary. Special token strings are treated as plain text.
    - ``chosen_mask`` and ``rejected_mask``: 1 for tokens that contribute to the loss. The prompt is always excluded.
    - ``usable``: whether both completions contribute to the loss. False if the sides are identical or one is missing.
    - ``part``: starts at 0. Conversations longer than ``turns_per_part`` turns are split across rows, so that no
      conversation has to fit in a single task. Concatenate their values in ``part`` order.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows are removed, null
    text is treated as empty, and null roles default to the template's ``missing_role``. Rows with a null id are
    dropped. Other columns are ignored.
    """
    turns_df = _union_sides(chosen, rejected, template, id_column)
    # Non-skewed pairs reuse one shuffle for all steps. Only skewed pairs are reshuffled at each step.
    hot_keys = find_hot_keys(turns_df, col("pair_id"))
    regular_df, skewed_df = (
        turns_df.filter(hot_keys.include(col("pair_id")) == is_hot)
        for is_hot in (False, True)
    )
    numbered_dfs = [
        _add_turn_positions(regular_df.repartition("pair_id"), regular_df),
        *([_add_turn_positions(skewed_df, skewed_df)] if hot_keys else []),
    ]
    parts = union_all(_align_parts(df, turns_per_part) for df in numbered_dfs)
    completions = {
        side: F.slice(side, col("shared_turns") + 1, size(side)) for side in SIDES
    }
    sections = {"prompt": F.slice("chosen", 1, col("shared_turns")), **completions}
    rendered = parts.withColumns(
        {name: template.segments(section) for name, section in sections.items()}
    )
    encoded = rendered.withColumn(
        "encoded", _make_section_encoder(chosen, tokenizer_file)(struct(*SECTIONS))
    )
    return encoded.select(
        "pair_id",
        "part",
        "shared_turns",
        *(array_join(col(name).text, "").alias(name) for name in SECTIONS),
        *(col(f"encoded.{name}.ids").alias(f"{name}_ids") for name in SECTIONS),
        *(col(f"encoded.{side}.mask").alias(f"{side}_mask") for side in SIDES),
        (
            array_contains("chosen.trained", True)
            & array_contains("rejected.trained", True)
        ).alias("usable"),
    )


def _union_sides(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate, id_column: str
) -> DataFrame:
    return union_all(
        project(
            df,
            pair_id=quoted_col(id_column),
            side=lit(side),
            unnumbered=isnull("turn"),
            turn="turn",
            role=coalesce("role", lit(template.missing_role)),
            text=coalesce("text", lit("")),
        )
        for side, df in zip(SIDES, (chosen, rejected))
    ).filter("pair_id is not null")


def _add_turn_positions(turns: DataFrame, key_source_df: DataFrame) -> DataFrame:
    window = SlicedWindow(["pair_id", "side"], ["unnumbered", "turn", "role", "text"])
    return window.running_totals(
        window.slice(turns.distinct(), key_source_df), {"position": lit(1)}
    )


def _align_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each part's turns into one array per side, and count those in the pair's common prefix."""
    turn = struct("position", "role", "text")
    parts = turns.groupBy(
        "pair_id", expr(f"int((position - 1) div {turns_per_part})").alias("part")
    ).agg(
        *(
            sort_array(collect_list(when(col("side") == side, turn))).alias(side)
            for side in SIDES
        )
    )
    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    parts = parts.withColumn(
        "shared_turns", (array_position(turn_matches, False) - 1).cast("int")
    )
    # Only a full part can be followed by another, so this is empty unless a conversation reaches turns_per_part.
    full_parts = parts.filter(greatest(*map(size, SIDES)) == turns_per_part)
    divergent_parts = full_parts.filter(col("shared_turns") < turns_per_part)
    first_divergence = divergent_parts.groupBy("pair_id").agg(
        F.min("part").alias("parted")
    )
    shared_turns = when(col("part") > col("parted"), 0).otherwise(col("shared_turns"))
    return parts.join(first_divergence, "pair_id", "left").withColumn(
        "shared_turns", shared_turns
    )


def _make_section_encoder(df: DataFrame, tokenizer_file: str):
    encoder = df.sparkSession.sparkContext.broadcast(
        LibraryEncoder(tokenizer_file, plain_text=True)
    )

    def encode_section(section: pa.Array) -> pa.Array:
        segments = section.flatten()
        ids, lengths = from_list_array(encoder.value.encode(segments.field("text")))
        mask = np.repeat(
            segments.field("trained").to_numpy(zero_copy_only=False), lengths
        ).astype(np.int8)
        row_lengths = segment_sums(
            lengths, lengths_to_offsets(section.value_lengths().to_numpy())
        )
        return pa.StructArray.from_arrays(
            [to_list_array(ids, row_lengths), to_list_array(mask, row_lengths)],
            ["ids", "mask"],
        )

    def encode_sections(sections: pa.StructArray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [encode_section(sections.field(name)) for name in SECTIONS], SECTIONS
        )

    fields = ", ".join(
        f"{name} struct<ids array<int>, mask array<tinyint>>" for name in SECTIONS
    )
    return make_arrow_udf(
        df.sparkSession, encode_sections, f"struct<{fields}>", 4 << 20
    )
