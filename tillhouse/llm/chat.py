"""Render multi-speaker conversations from each speaker's perspective.

The target speaker's turns take the assistant role, everyone else becomes a named user, and the loss
mask covers only the target speaker's turns. A conversation with n speakers yields n training texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arithmetic import floor_div
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.running import sum_preceding, with_running_aggregates
from tillhouse.operators.skew import apply_by_group_size


@dataclass(frozen=True)
class ChatTemplate:
    """Role headers and turn delimiters, ChatML by default. ``%s`` in ``user`` takes the name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"


def render_per_speaker(
    turns: DataFrame,
    speaker_col: str = "role",
    system_role: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation once per speaker, excluding ``system_role``.

    ``turns`` requires ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``;
    other columns are ignored. The result has ``conv_id``, ``speaker``, ``part``, ``n_turns``,
    ``text`` and ``mask``, the code point ranges (``start``, ``stop``) of the speaker's turns
    including the end-of-turn marker. Conversations longer than ``turns_per_part`` are split into
    parts, numbered from 0, that concatenate to the full text. ``has_markers`` flags parts where a
    turn's text contains the end-of-turn marker and could therefore inject a fake turn.

    Turns are ordered by turn number (nulls last), then speaker and text; duplicate rows are kept.
    Null text is treated as empty, and text is never truncated. A null speaker is a user with an
    empty name. A conversation with no eligible speaker is rendered once, with an empty mask and a
    null ``speaker``. Names are URL-encoded. Rows with a null ``conv_id`` form one conversation.
    """
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.col(speaker_col).alias("by"),
        F.coalesce("text", F.lit("")).alias("words"),
    )
    turns = turns.select("conv_id", turn_struct.alias("said"))
    speakers = turns.select("conv_id", F.col("said.by").alias("speaker"))
    speakers = speakers.filter(F.col("speaker") != system_role).distinct()

    def apply_template(turn: Column) -> Column:
        is_assistant = F.coalesce(turn.by == F.col("speaker"), F.lit(False))
        user_header = F.format_string(
            template.user, F.url_encode(F.coalesce(turn.by, F.lit("")))
        )
        header = F.when(is_assistant, template.assistant).when(
            turn.by == system_role, template.system
        )
        body = F.concat(turn.words, F.lit(template.end_of_turn)).alias("body")
        return F.struct(
            is_assistant.alias("own"), header.otherwise(user_header).alias("head"), body
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["head"], turn.body, F.lit(template.separator))

    perspectives = join_lookup(
        _chunk_turns(turns, turns_per_part), speakers, ["conv_id"]
    )
    has_markers = F.exists(
        "turns", lambda turn: turn.words.contains(template.end_of_turn)
    )
    return perspectives.withColumn(
        "framed", F.transform("turns", apply_template)
    ).select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("framed", render_turn), "").alias("text"),
        _build_loss_mask(F.col("framed"), len(template.separator)).alias("mask"),
        has_markers.alias("has_markers"),
    )


def _chunk_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts and collect sorted ``turns`` per ``conv_id`` and ``part``."""

    def assign_single_part(df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.lit(0).cast("long"))

    def split_into_parts(df: DataFrame) -> DataFrame:
        indexed = with_running_aggregates(
            df, ["conv_id"], ["said"], part=sum_preceding(F.lit(1))
        )
        return indexed.withColumn("part", floor_div(F.col("part"), turns_per_part))

    chunked = apply_by_group_size(
        turns, ["conv_id"], assign_single_part, split_into_parts, turns_per_part
    )
    sorted_turns = F.sort_array(F.collect_list("said"))
    return chunked.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


def _build_loss_mask(templated_turns: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn["head"])
        stop = start + F.length(turn.body)
        span = F.struct(start.alias("start"), stop.alias("stop"))
        spans = F.when(turn.own, F.array_append(acc.spans, span)).otherwise(acc.spans)
        return F.struct(
            (stop + separator_length).alias("position"), spans.alias("spans")
        )

    acc_type = "struct<position: long, spans: array<struct<start: long, stop: long>>>"
    return F.aggregate(
        templated_turns, F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_spans
    )["spans"]
