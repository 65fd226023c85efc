"""Format conversations as training text with a loss mask, validated by round-trip parsing.

Each turn is first rendered unescaped. If the template's parser doesn't return the same turn, it is
retried with more escaping. The assembled text is then parsed again and compared with all of its
source turns. Only built-in DataFrame operations are used, and the text is shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from halfstar.functions.numeric import truncating_div
from halfstar.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_running_sums
from halfstar.workspace import materialize

PART_BYTES = 1024**2

_MAX_TURNS_PER_PART = 1024
_PART_KEYS = ["conv_id", "part", "is_whole"]


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's ``part`` and ``is_whole``, true if its conversation fits in one part."""
    turn_size = greatest(
        octet_length("text"), lit(part_bytes // _MAX_TURNS_PER_PART), lit(1)
    )
    conv_sizes = turns.groupBy("conv_id").agg(F.sum(turn_size).alias("total"))
    oversized_convs = materialize(conv_sizes.filter(col("total") > part_bytes))
    single_part_columns = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    if oversized_convs.isEmpty():
        return turns.withColumns(single_part_columns)

    joined = lookup(turns, oversized_convs, ["conv_id"])
    turns_to_split = materialize(
        joined.filter(col("total").isNotNull()).withColumn("size", turn_size)
    )
    split_turns = with_running_sums(
        turns_to_split, ["conv_id"], _turn_order(), ["size"]
    ).select(
        *turns.columns,
        truncating_div(col("size_before"), part_bytes).alias("part"),
        lit(False).alias("is_whole"),
    )
    return (
        joined.filter(col("total").isNull())
        .drop("total")
        .withColumns(single_part_columns)
        .unionByName(split_turns)
    )


def _escape_for_round_trip(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add a ``written`` struct of role and text with the minimum escaping needed to round-trip."""
    source = struct("role", "text")
    written = col("written")
    turns = turns.withColumn("written", source)
    for escape in (template.escape_lookalikes, template.escape_controls):
        parsed = template.parse(template.render(written["role"], written["text"]))
        escaped = struct(
            *[escape(written[name]).alias(name) for name in ("role", "text")]
        )
        updated = when(parsed == array(source), written).otherwise(escaped)
        turns = turns.withColumn("written", updated)
    return turns


def _extract_field(structs: Column | str, name: str) -> Column:
    return transform(structs, lambda x: x[name])


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` rows as ``formatted`` conversations.

    ``loss_mask`` holds the zero-based ``start`` and the ``length``, in code points, of each text
    whose role is in ``loss_roles``. ``n_escaped`` counts the turns that needed escaping. A
    conversation over ``part_bytes`` or 1024 turns is split across rows with ``is_whole`` set to
    false; concatenate them in ``part`` order to get its text. A turn is never split.

    A null role or text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are kept. Rows with
    a null id form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in ("role", "text")
    )
    turns = _assign_parts(turns.select("conv_id", "turn", role, text), part_bytes)
    # Escape after repartitioning to avoid shuffling a second copy of each text.
    turns = turns.withColumn("route", xxhash64(*_PART_KEYS)).repartition("route")
    turns = _escape_for_round_trip(turns, template)

    written = col("written")
    source = struct("role", "text")
    running_window = Window.partitionBy("route", *_PART_KEYS).orderBy(*_turn_order())
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    text_span = struct(
        (col("start") + length(template.opening(written["role"]))).alias("start"),
        length(written["text"]).cast("long").alias("length"),
    )
    loss_span = when(col("role").isin(*loss_roles), text_span).alias("loss")
    parts = (
        turns.withColumn("rendered", template.render(written["role"], written["text"]))
        .withColumn(
            "start", F.sum(length("rendered")).over(running_window) - length("rendered")
        )
        .withColumn(
            "piece", struct("start", "rendered", source.alias("source"), loss_span)
        )
        .groupBy("route", *_PART_KEYS)
        .agg(
            sort_array(collect_list("piece")).alias("pieces"),
            count_if(written != source).alias("n_escaped"),
        )
        .withColumn("formatted", array_join(_extract_field("pieces", "rendered"), ""))
    )
    round_trips = template.parse(col("formatted")) == _extract_field("pieces", "source")
    parse_error = raise_error(
        format_string("Conversation %s doesn't parse back", "conv_id")
    )
    return parts.select(
        *_PART_KEYS,
        when(round_trips, col("formatted")).otherwise(parse_error).alias("formatted"),
        array_compact(_extract_field("pieces", "loss")).alias("loss_mask"),
        "n_escaped",
    )


def parse_chats(
    chats: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Add each row's parsed ``turns`` and the unescaped ``loss_text`` selected by its loss mask."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substring("formatted", span["start"] + 1, span["length"])
        )

    loss_text = array_join(transform("loss_mask", extract_span_text), "")
    return chats.withColumns(
        {"turns": template.parse(col("formatted")), "loss_text": loss_text}
    )
