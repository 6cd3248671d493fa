"""Render chat transcripts from each participant's perspective, with loss masks.

A multi-speaker conversation produces one training example per speaker: that speaker is the
assistant, whose messages contribute to the loss, and all others are named users. Only built-in
functions are used, so no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.operators.ranking import with_row_number
from gridtally.operators.skew import (
    find_hot_keys,
    join_aggregate,
    transform_with_hot_keys,
)


class ChatTemplate(NamedTuple):
    """Message format: opening, role, [naming, name], header end, text, closing, separator."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    header_end: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"


DEFAULT_CHAT_TEMPLATE = ChatTemplate()
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = DEFAULT_CHAT_TEMPLATE,
    max_messages: int = 1000,
) -> DataFrame:
    """Return one row per conversation, `perspective` (the speaker acting as assistant) and `part`.

    * `text`: the rendered transcript
    * `messages`: each message's `turn`, `role` and `name`, the `start` and `end` of its text
      including the closing delimiter, and whether it contributes to the loss (`learned`). Offsets
      are zero-based and count code points; ends are exclusive.
    * `loss_mask`: the (`start`, `end`) spans of the `learned` messages

    A conversation of up to `max_messages` messages has a single part, 0. Longer ones are split into
    parts of that size without ever being collected in one task. Every participant gets every part.
    Leading system messages are prepended to each later part, in addition to its own messages, and
    are excluded from the loss; the combined messages must fit in one task.

    Messages are ordered by turn, speaker and text, nulls first, and deduplicated on all four input
    columns. System speakers keep their role, and a null speaker becomes the user `unknown`. Neither
    gets a perspective, so a conversation with only those speakers returns no rows. Whitespace in
    names becomes `_`, and null texts are treated as empty. Texts are never truncated or escaped, so
    rely on the offsets instead of parsing delimiters. Rows with a null conversation id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    # Wrap the id in a struct to make joins on it null-safe.
    messages = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.col(speaker_col).cast("string").alias("speaker"),
            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        ).alias("message"),
    )
    hot_keys = find_hot_keys(messages, ["conversation"], max_messages)
    views = transform_with_hot_keys(
        messages,
        hot_keys,
        _build_full_views,
        lambda df: _build_chunked_views(df, system_speakers, max_messages),
    )
    views = views.filter(F.col("perspective").isNotNull())
    views = views.filter(~F.col("perspective").isin(*system_speakers))
    return _render(views, system_speakers, template).select(
        F.col("conversation.id").alias(conversation_col),
        "perspective",
        "part",
        "text",
        "messages",
        "loss_mask",
    )


def _group_messages(messages: DataFrame, *keys: Column | str) -> DataFrame:
    return messages.groupBy(*keys).agg(
        F.sort_array(F.collect_set("message")).alias("messages")
    )


def _build_full_views(messages: DataFrame) -> DataFrame:
    speaker = F.explode(F.array_distinct("messages.speaker")).alias("perspective")
    part = F.lit(0).cast("long").alias("part")
    return _group_messages(messages, "conversation").select(
        "conversation", part, "messages", speaker
    )


def _build_chunked_views(
    messages: DataFrame, system_speakers: Sequence[str], max_messages: int
) -> DataFrame:
    numbered = with_row_number(messages.distinct(), "conversation", "message")
    is_system = F.col("message.speaker").isin(*system_speakers).eqNullSafe(True)
    first_row_numbers = numbered.groupBy("conversation").agg(
        F.min("row_no").alias("first_no"),
        F.min(F.when(~is_system, F.col("row_no"))).alias("first_spoken_no"),
    )
    joined = join_aggregate(numbered, first_row_numbers, ["conversation"])
    system_prompts = _group_messages(
        joined.filter(is_system).filter("row_no < first_spoken_no"), "conversation"
    )
    system_prompts = system_prompts.withColumnRenamed("messages", "opening")
    part = F.expr(f"(row_no - first_no) div {max_messages:d}").alias("part")
    parts = join_aggregate(
        _group_messages(joined, "conversation", part),
        system_prompts,
        ["conversation"],
        "left",
    )
    prompt_prefix = F.filter(
        F.coalesce("opening", F.array()), lambda msg: msg < F.col("messages")[0]
    )
    parts = parts.select(
        "conversation", "part", F.concat(prompt_prefix, "messages").alias("messages")
    )
    speakers = numbered.select(
        "conversation", F.col("message.speaker").alias("perspective")
    )
    return parts.join(speakers.distinct(), "conversation")


def _render(
    views: DataFrame, system_speakers: Sequence[str], template: ChatTemplate
) -> DataFrame:
    start_token, name_prefix, header_end, end_token, separator = map(F.lit, template)

    def format_message(message: Column) -> Column:
        role = (
            F.when(message["speaker"] == F.col("perspective"), "assistant")
            .when(message["speaker"].isin(*system_speakers), "system")
            .otherwise("user")
        )
        speaker = F.coalesce(message["speaker"], F.lit(UNKNOWN_SPEAKER))
        name = F.when(role == "user", F.regexp_replace(speaker, r"\s", "_"))
        return F.struct(
            message["turn"].alias("turn"),
            role.alias("role"),
            name.alias("name"),
            F.concat_ws(
                "", start_token, role, F.concat(name_prefix, name), header_end
            ).alias("header"),
            F.concat(message["text"], end_token).alias("body"),
        )

    def build_span(message: Column, index: Column) -> Column:
        start = F.col("offsets")[index] + F.length(message["header"])
        return F.struct(
            *(message[field].alias(field) for field in ("turn", "role", "name")),
            start.alias("start"),
            (start + F.length(message["body"])).alias("end"),
            (message["role"] == "assistant").alias("learned"),
        )

    def add_offset(offsets: Column, block: Column) -> Column:
        return F.array_append(offsets, F.element_at(offsets, -1) + F.length(block))

    blocks = F.transform(
        "messages", lambda msg: F.concat(msg["header"], msg["body"], separator)
    )
    assistant_messages = F.filter("messages", lambda msg: msg["learned"])
    loss_mask = F.transform(
        assistant_messages,
        lambda msg: msg.dropFields("turn", "role", "name", "learned"),
    )
    return (
        views.withColumn("messages", F.transform("messages", format_message))
        .withColumn("blocks", blocks)
        # The explode stops Spark from inlining this sum into `build_span` and recomputing it per message.
        .withColumn(
            "offsets", F.explode(F.array(F.aggregate("blocks", F.lit([0]), add_offset)))
        )
        .withColumn("messages", F.transform("messages", build_span))
        .withColumns({"text": F.array_join("blocks", ""), "loss_mask": loss_mask})
    )
