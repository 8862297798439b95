"""Convert multi-party dialogues into chat training examples, one per speaker perspective.

Uses only native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lendwright.operators.joins import skew_safe_join
from lendwright.operators.skew import with_row_numbers
from lendwright.sources.scratch import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render each message. Defaults to ChatML with speaker names."""

    open_message: str = "<|im_start|>"
    before_name: str = " name="
    close_header: str = "\n"
    close_message: str = "<|im_end|>"
    after_message: str = "\n"


def render_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = 1024,
) -> DataFrame:
    """Render each dialogue once per participant from ``conv_id``, ``turn``, speaker and ``text``.

    That participant, the ``perspective``, gets the assistant role and the others become named
    users. System speakers keep the system role and have no perspective. Output columns:

    - ``conv_id``, ``part`` and ``perspective``: the composite key.
    - ``text``: the rendered dialogue.
    - ``messages``: each message's ``turn``, ``role``, ``name`` and ``trained`` flag, plus the
      ``start`` and exclusive ``end`` character offsets of its content and closing delimiter.
    - ``loss_spans`` and ``trained_chars``: the assistant spans (the loss mask) and their total
      length. Offsets are computed from lengths, so delimiters inside a message cannot shift them.

    Dialogues longer than ``max_turns`` messages are split into consecutive parts, numbered from 0,
    so no task holds an entire oversized dialogue. Each part is rendered for its own speakers.

    Messages are ordered by turn (nulls last), speaker and text, and exact duplicates are dropped.
    Null text is treated as empty, a null speaker as "unknown", and rows with a null ``conv_id`` as
    one dialogue. Text is never truncated and other columns are ignored. A dialogue with no
    participants produces no rows.
    """
    messages_df = turns_df.select(
        struct("conv_id").alias("dialogue"),
        struct(
            isnull("turn").alias("unplaced"),
            "turn",
            coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
                "speaker"
            ),
            coalesce("text", lit("")).alias("content"),
        ).alias("message"),
    )

    def is_system(speaker: Column) -> Column:
        return speaker.isin(*system_speakers)

    def format_message(message: Column) -> Column:
        speaker = message["speaker"]
        is_assistant = speaker == col("perspective")
        role = (
            when(is_assistant, "assistant")
            .when(is_system(speaker), "system")
            .otherwise("user")
        )
        name = when(role == "user", regexp_replace(speaker, r"(?U)[\s\p{C}<|>]+", "_"))
        role_label = concat_ws(template.before_name, role, name)
        header = concat(
            lit(template.open_message), role_label, lit(template.close_header)
        )
        return struct(
            message["turn"].alias("turn"),
            role.alias("role"),
            name.alias("name"),
            header.alias("head"),
            concat(message["content"], lit(template.close_message)).alias("body"),
        )

    speakers = array_distinct("said.speaker")
    perspectives_df = _split_dialogues(messages_df, max_turns).withColumn(
        "perspective", explode(F.filter(speakers, lambda speaker: ~is_system(speaker)))
    )
    formatted_df = perspectives_df.withColumn(
        "script", transform("said", format_message)
    )
    separator = lit(template.after_message)
    message_texts = transform(
        "script", lambda msg: concat(msg["head"], msg["body"], separator)
    )
    rendered_df = formatted_df.select(
        "dialogue.conv_id",
        "part",
        "perspective",
        array_join(message_texts, "").alias("text"),
        _message_spans(col("script"), len(template.after_message)).alias("messages"),
    )
    assistant_messages = F.filter("messages", lambda msg: msg["trained"])
    spans = transform(
        assistant_messages,
        lambda msg: msg.dropFields("turn", "role", "name", "trained"),
    )
    total = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return rendered_df.withColumn("loss_spans", spans).withColumn(
        "trained_chars", total
    )


def _split_dialogues(messages_df: DataFrame, max_turns: int) -> DataFrame:
    """Collect sorted, deduplicated messages into a ``said`` array per ``dialogue`` and ``part``.

    Only oversized dialogues incur the range sort that assigns row numbers to their messages.
    """
    counts_df = messages_df.groupBy("dialogue").count()
    oversized_df = materialize(counts_df.filter(col("count") > max_turns))
    parts_df = messages_df.withColumn("part", lit(0).cast("long"))
    if not oversized_df.isEmpty():
        joined_df = skew_safe_join(
            messages_df, oversized_df, "dialogue", "message", "left"
        )
        to_split_df = materialize(
            joined_df.filter(isnotnull("count")).drop("count").distinct()
        )
        numbered_df = with_row_numbers(to_split_df, ["dialogue"], ["message"])
        split_df = numbered_df.selectExpr(
            "dialogue", "message", f"(row_number - 1) div {max_turns}"
        )
        unsplit_df = joined_df.filter(isnull("count")).selectExpr(
            "dialogue", "message", "0L AS part"
        )
        parts_df = unsplit_df.union(split_df)
    sorted_messages = sort_array(collect_set("message")).alias("said")
    return parts_df.groupBy("dialogue", "part").agg(sorted_messages)


def _message_spans(messages: Column, separator_length: int) -> Column:
    """Return each message's metadata and offsets in the rendered text, using cumulative lengths."""

    def append_end_offset(acc: Column, message: Column) -> Column:
        length = F.length(message["head"]) + F.length(message["body"])
        return array_append(acc, element_at(acc, -1) + separator_length + length)

    def build_span(message: Column, end: Column) -> Column:
        return struct(
            *(message[name].alias(name) for name in ("turn", "role", "name")),
            (message["role"] == "assistant").alias("trained"),
            (end - F.length(message["body"])).alias("start"),
            end.alias("end"),
        )

    end_offsets = aggregate(messages, array(lit(-separator_length)), append_end_offset)
    return zip_with(messages, F.slice(end_offsets, 2, size(messages)), build_span)
