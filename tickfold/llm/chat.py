"""Render each conversation from every participant's perspective, using only Spark SQL."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickfold.llm.corpus import build_lookup, null_safe_join_key, read_corpus
from tickfold.operators.series import Series, preceding_sum
from tickfold.workspace import materialize

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

# Per-turn overhead added to the text length when sizing parts.
_TURN_OVERHEAD_CHARS = 32

_LAST_POSITION = 2**62


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    user: str = "user name="

    def defuse(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def opening(self, turn: Column, speaker: Column) -> Column:
        """Return the header that precedes a turn's text, from the perspective of ``speaker``."""
        role = (
            when(turn["role"] == SYSTEM_ROLE, SYSTEM_ROLE)
            .when(turn["role"] == speaker, self.assistant)
            .otherwise(concat(lit(self.user), turn["name"]))
        )
        return concat(lit(self.start), role, lit("\n"))


def render_participant_views(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 500_000
) -> DataFrame:
    """Render the ``turns`` (conv_id, turn, role, text) of each conversation for each participant.

    Every role except ``system`` is a participant. A participant's view renders their own turns as
    the assistant and other participants as named users. Returns conv_id, speaker, part, n_turns,
    text and ``mask``. The loss mask holds the character spans to train on (zero-based, end
    exclusive), one per turn of the speaker, covering its text and end marker. Conversations longer
    than ``part_chars`` characters are split at turn boundaries into consecutive parts of roughly
    that length, so no task has to hold a long conversation in full.

    Null text is treated as empty, a null role becomes ``unknown``, and null ids form one
    conversation. Turns are ordered by number (nulls last), then by role and text; duplicate rows
    are all rendered. A conversation without participants produces one view with a null speaker and
    an empty mask. Other columns are ignored, and empty input returns no rows.
    """
    role = coalesce("role", lit(UNKNOWN_SPEAKER))
    normalised = turns.select(
        "conv_id",
        null_safe_join_key("conv_id").alias("conv_key"),
        coalesce(col("turn").cast("bigint"), lit(_LAST_POSITION)).alias("position"),
        role.alias("role"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn("size", length("text") + _TURN_OVERHEAD_CHARS)

    conv_sizes = normalised.groupBy("conv_key").agg(F.sum("size").alias("size"))
    oversized = build_lookup(
        conv_sizes.filter(col("size") > part_chars).select("conv_key"), "conv_key"
    )
    single_part = _group_turns_by_part(
        oversized.join(normalised, "left_anti").withColumn("part", lit(0)), template
    )
    speakers = array_remove(array_distinct("turns.role"), SYSTEM_ROLE)
    views = single_part.withColumn("speaker", explode_outer(speakers)).unionByName(
        _render_view_parts(
            materialize(oversized.join(normalised, "left_semi")), template, part_chars
        )
    )
    return views.select(
        "conv_id",
        "speaker",
        "part",
        size("turns").alias("n_turns"),
        _text(template).alias("text"),
        _build_loss_mask(template).alias("mask"),
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with its loss mask."""
    return render_participant_views(read_corpus(spark, data_dir, "conversations"))


def _render_view_parts(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Split long conversations into parts and return one row per part and speaker.

    Turns are assigned to parts by start offset, so a very long turn leaves gaps in the numbering.
    """
    series = Series.by_quantiles(turns, ["conv_key"], ["position"])
    series = replace(series, order=["position", "role", "text"])
    with_offsets = series.with_running(turns, before=preceding_sum("size"))
    parts = _group_turns_by_part(
        with_offsets.withColumn("part", floor(col("before") / part_chars)), template
    )
    speakers = turns.filter(col("role") != SYSTEM_ROLE).selectExpr(
        "conv_key", "role AS speaker"
    )
    return build_lookup(speakers.distinct(), "conv_key").join(parts, "left")


def _group_turns_by_part(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per conversation part, with its ``turns`` sorted and escaped for rendering."""

    def prepare_turn(turn: Column) -> Column:
        return struct(
            turn["role"].alias("role"),
            template.defuse(regexp_replace(turn["role"], r"\s", "_")).alias("name"),
            concat(template.defuse(turn["text"]), lit(template.end)).alias("body"),
        )

    sorted_turns = sort_array(collect_list(struct("position", "role", "text")))
    parts = df.groupBy("conv_key", "conv_id", "part")
    return parts.agg(transform(sorted_turns, prepare_turn).alias("turns"))


def _text(template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(template.opening(turn, col("speaker")), turn["body"], lit("\n"))

    return array_join(transform("turns", render_turn), "")


def _build_loss_mask(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + length(template.opening(turn, col("speaker")))
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == col("speaker"), extended_spans).otherwise(
            acc["spans"]
        )
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    acc_schema = "struct<offset: int, spans: array<struct<start: int, end: int>>>"
    return aggregate(
        "turns", struct(lit(0), array()).cast(acc_schema), accumulate_spans
    )["spans"]
