"""Build one training example per participant from multi-party conversations, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    lit,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from shoptrail.llm.columns import quoted_col, text_of
from shoptrail.operators.joins import join_details
from shoptrail.operators.ranking import add_global_row_number
from shoptrail.storage import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: the role header, the text, ``end`` and ``separator``. Defaults to ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name={name}\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def render_per_speaker(
    turns: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    part_messages: int | None = None,
    system_speaker: str = "system",
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as assistant and the others as named users.

    ``turns`` has one row per message. ``system_speaker`` is not a participant; its messages remain system messages.
    The result has the conversation id and:

    - ``part``: 0, unless conversations are split with ``part_messages``.
    - ``perspective``: the speaker rendered as assistant; null, in a single row, if there are only system messages.
    - ``text``: the rendered conversation.
    - ``message_mask``: one flag per message, true for assistant messages.
    - ``loss_spans``: ``start`` and ``end`` (zero-based code points, end exclusive) of each assistant message in
      ``text``, including its end marker but not its header. Spans are computed from lengths rather than by searching,
      so a marker inside a message, which is left unescaped, can't shift them.

    By default a conversation is rendered in full regardless of length, so it must fit in one row. For larger
    conversations, pass ``part_messages``: they are then sorted across tasks and split into consecutive parts of that
    many messages, each rendered for its own speakers and without earlier parts as context.

    Null text is treated as empty, and text is never truncated. A null speaker becomes ``unknown``; whitespace and
    ``<|>`` in a user name become ``_``. Null turns sort last, and ties are broken by speaker, then text. Duplicate
    rows are each rendered. Null is treated as a regular conversation id. Empty input gives empty output, and other
    columns are ignored.
    """
    if part_messages is not None and part_messages < 1:
        raise ValueError("a part needs at least one message")
    messages = turns.select(
        quoted_col(conversation_column).alias("conversation"),
        quoted_col(turn_column).isNull().alias("is_unnumbered"),
        quoted_col(turn_column).alias("turn"),
        coalesce(quoted_col(speaker_column).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_of(text_column).alias("text"),
    )
    turn_window = Window.partitionBy("conversation", "part").orderBy(
        *messages.columns[1:]
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix = template.end + template.separator

    def render_non_assistant_header(speaker: Column) -> Column:
        user_header = replace(
            lit(template.user), lit("{name}"), regexp_replace(speaker, r"[\s<|>]", "_")
        )
        return when(speaker == system_speaker, template.system).otherwise(user_header)

    def is_assistant(message: Column) -> Column:
        return message.speaker.eqNullSafe(col("perspective"))

    def render_message(message: Column) -> Column:
        header = when(is_assistant(message), template.assistant).otherwise(
            render_non_assistant_header(message.speaker)
        )
        return concat(header, message.text, lit(suffix))

    def compute_loss_span(message: Column, assistant_index: Column) -> Column:
        # ``offset`` is the message's start assuming no assistant headers. Each preceding assistant header shifts it.
        shift = len(template.assistant) - F.length(
            render_non_assistant_header(message.speaker)
        )
        start = (
            message.offset + assistant_index * shift + len(template.assistant)
        ).cast("int")
        return struct(
            start.alias("start"),
            (start + F.length(message.text) + len(template.end)).alias("end"),
        )

    length = (
        F.length(render_non_assistant_header(col("speaker")))
        + F.length("text")
        + len(suffix)
    )
    with_offsets = _assign_part_numbers(messages, part_messages).withColumns(
        {
            "place": row_number().over(turn_window),
            "offset": coalesce(F.sum(length).over(preceding_window), lit(0)),
        }
    )
    sorted_messages = sort_array(
        collect_list(struct("place", "offset", "speaker", "text"))
    )
    conversations = with_offsets.groupBy("conversation", "part").agg(
        sorted_messages.alias("messages")
    )
    participants = array_distinct(array_remove(col("messages.speaker"), system_speaker))
    return conversations.withColumn("perspective", explode_outer(participants)).select(
        col("conversation").alias(conversation_column),
        "part",
        "perspective",
        array_join(transform("messages", render_message), "").alias("text"),
        transform("messages", is_assistant).alias("message_mask"),
        transform(F.filter("messages", is_assistant), compute_loss_span).alias(
            "loss_spans"
        ),
    )


def _assign_part_numbers(messages: DataFrame, part_messages: int | None) -> DataFrame:
    """Add a ``part`` column. Only conversations over the limit are sorted and split; the rest get part 0."""
    keys = ["conversation"]
    first_part = lit(0).cast("bigint")
    if part_messages is None:
        return messages.withColumn("part", first_part)
    oversized_ids = materialize(
        messages.groupBy(*keys)
        .count()
        .filter(col("count") > part_messages)
        .select(*keys)
    )
    if oversized_ids.isEmpty():
        return messages.withColumn("part", first_part)
    unsplit = join_details(messages, oversized_ids, keys, "left_anti").withColumn(
        "part", first_part
    )
    # Using the input partition id as the last sort key spreads heavily duplicated rows across range partitions.
    to_split = join_details(
        messages.withColumn("origin", spark_partition_id()),
        oversized_ids,
        keys,
        "left_semi",
    )
    numbered = add_global_row_number(to_split, [asc(name) for name in to_split.columns])
    numbered = join_details(
        numbered, numbered.groupBy(*keys).agg(F.min("place").alias("first_place")), keys
    )
    part = expr(f"(place - first_place) div {part_messages}")
    return unsplit.unionByName(numbered.select(*messages.columns, part.alias("part")))
