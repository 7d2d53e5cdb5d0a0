"""Deduplicate logged conversation snapshots and render them as training text.

A service that logs the full history with every request produces many snapshots of a conversation,
each a prefix of the next. Every turn gets a rolling hash of the preceding turns, and an anti-join
drops conversations whose full hash matches a prefix of another. Only the remaining ones are
rendered. This uses only built-in functions, and only hashes are shuffled before rendering.

To handle skew, running aggregates are computed within segments of consecutive turns and then
combined across segments, so even a conversation with a third of all rows is spread over several
tasks. A segment is a bucket of turn numbers (the `stretch` column), split further (the `cut`
column) where many turns have the same or a null turn number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    floor,
    length,
    lit,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clearbook.llm.frames import lookup, require, store

PART_TURNS = 4096
UNKNOWN_ROLE = "unknown"

_TURN_BUCKET_KEYS = ["conv_id", "stretch"]
_SEGMENT_KEYS = [*_TURN_BUCKET_KEYS, "cut"]
_HASH_COLUMNS = ("high", "low")
_PREFIX_KEYS = ["n_turns", *_HASH_COLUMNS]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around the role and text of each turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _prepare_turns(chat_logs: DataFrame, part_turns: int) -> DataFrame:
    require(part_turns > 0, "part_turns must be positive")
    turns = chat_logs.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    digest = unhex(md5(concat_ws(":", length("role"), "role", "text")))
    return turns.withColumns(
        {"stretch": expr(f"turn div {part_turns:d}"), "digest": digest}
    )


def _count_turn_ties(digests: DataFrame, part_turns: int) -> DataFrame:
    """Count the rows at (`tied`) and preceding (`before`) each turn number in oversized buckets."""
    oversized = (
        digests.groupBy(*_TURN_BUCKET_KEYS).count().filter(col("count") > part_turns)
    )
    counts = (
        digests.join(
            lookup(oversized, "overfull-stretches"), _TURN_BUCKET_KEYS, "left_semi"
        )
        .groupBy(*_TURN_BUCKET_KEYS, "turn")
        .agg(count("*").alias("tied"))
    )
    preceding_count = F.sum("tied").over(
        Window.partitionBy(*_TURN_BUCKET_KEYS).orderBy("turn")
    ) - col("tied")
    return lookup(
        counts.select("conv_id", "turn", "tied", preceding_count.alias("before")),
        "tied-turns",
    )


def _split_oversized_buckets(
    turns: DataFrame, tie_counts: DataFrame, part_turns: int
) -> DataFrame:
    """Add `cut`, which splits a bucket into segments of about `part_turns` turns without sorting.

    Digests are uniformly distributed, so their leading bytes approximate a turn's rank among ties.
    """
    quantile = conv(F.hex(substring("digest", 1, 6)), 16, 10).cast("bigint") / 2**48
    approx_rank = col("before") + floor(col("tied") * quantile)
    segment_index = zeroifnull(floor(approx_rank / part_turns)).alias("cut")
    return turns.join(tie_counts, ["conv_id", "turn"], "left").select(
        *turns.columns, segment_index
    )


def _over_preceding_segments(agg_expr: Column) -> Column:
    window = Window.partitionBy("conv_id").orderBy("stretch", "cut")
    return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _compute_turn_hashes(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return turn positions with their (position, digest) hashes, and the nonzero segment offsets."""
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("turn", "digest")
    digests = store(
        digests.withColumn("n_turns", row_number().over(segment_window)), "turn-places"
    )
    counts = digests.groupBy(*_SEGMENT_KEYS).count()
    offsets = counts.select(
        *_SEGMENT_KEYS, _over_preceding_segments(F.sum("count")).alias("offset")
    )
    offsets = lookup(offsets.filter("offset > 0"), "segment-offsets")
    position = zeroifnull("offset") + col("n_turns")
    hashes = [
        xxhash64(lit(column), position, "digest").alias(column)
        for column in _HASH_COLUMNS
    ]
    with_offsets = digests.join(offsets, _SEGMENT_KEYS, "left")
    return (
        with_offsets.select(*_SEGMENT_KEYS, position.alias("n_turns"), *hashes),
        offsets,
    )


def _find_superseded_conversations(hashes: DataFrame) -> DataFrame:
    """Return ids of conversations that are a prefix of a longer one or duplicate one with a smaller id.

    A prefix hash is the XOR of its turn hashes, each of which includes the turn's position.
    """
    xor_aggs = [bit_xor(column).alias(column) for column in _HASH_COLUMNS]
    prefix_exprs = [
        _over_preceding_segments(bit_xor(column)).alias(f"carried_{column}")
        for column in _HASH_COLUMNS
    ]
    segment_prefixes = (
        hashes.groupBy(*_SEGMENT_KEYS)
        .agg(*xor_aggs)
        .select(*_SEGMENT_KEYS, *prefix_exprs)
        .dropna()
    )
    prefix_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("n_turns")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_prefix_hash(column: str) -> Column:
        running_xor = zeroifnull(bit_xor(column).over(prefix_window))
        return running_xor.bitwiseXOR(zeroifnull(f"carried_{column}")).alias(column)

    prefix_hashes = (
        hashes.join(lookup(segment_prefixes, "segment-hashes"), _SEGMENT_KEYS, "left")
        .select(
            (col("n_turns") - 1).alias("length"),
            *map(compute_prefix_hash, _HASH_COLUMNS),
        )
        .filter("length > 0")
        .toDF(*_PREFIX_KEYS)
        .distinct()
    )
    conversation_hashes = hashes.groupBy("conv_id").agg(
        count("*").alias("n_turns"), *xor_aggs
    )
    deduplicated = conversation_hashes.groupBy(*_PREFIX_KEYS).agg(
        F.min("conv_id").alias("conv_id")
    )
    maximal = deduplicated.join(prefix_hashes, _PREFIX_KEYS, "left_anti")
    return conversation_hashes.select("conv_id").join(maximal, "conv_id", "left_anti")


def _trained_spans(turns: Column, template: ChatTemplate) -> Column:
    """Return the character spans of the trained role's texts, including their end delimiters."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header_length = len(template.before_role + template.after_role) + length(
            turn["role"]
        )
        start = acc["end"] + header_length
        end = start + length(turn["text"]) + len(template.after_text)
        extended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial_value = struct(lit(0), array())
    initial_value = initial_value.cast(
        "struct<end: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_conversations(
    chat_logs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Deduplicate snapshots in `chat_logs` (conv_id, turn, role, text) and apply `template`.

    Returns `conv_id`, `part`, `n_turns`, `text` and `trained_spans`, whose zero-based `start` and
    `end` character offsets define the loss mask. Conversations are compared by their ordered roles
    and texts, regardless of turn numbers. Prefixes of longer conversations are dropped, and the
    smallest id is kept among duplicates. A conversation of up to `part_turns` turns produces one
    row, part 0. Longer ones are split into several rows whose texts concatenate in `part` order.

    Duplicate rows count once. Null turn numbers sort last, and ties are broken by content digest.
    A null role becomes "unknown" and a null text becomes empty. Rows with a null `conv_id` are
    dropped, and other columns are ignored.
    """
    turns = _prepare_turns(chat_logs, part_turns)
    digests = store(
        turns.select(*_TURN_BUCKET_KEYS, "turn", "digest").distinct(), "turn-digests"
    )
    tie_counts = _count_turn_ties(digests, part_turns)
    hashes, offsets = _compute_turn_hashes(
        _split_oversized_buckets(digests, tie_counts, part_turns)
    )
    parts = (
        _split_oversized_buckets(turns, tie_counts, part_turns)
        .join(
            lookup(_find_superseded_conversations(hashes), "superseded"),
            "conv_id",
            "left_anti",
        )
        .join(offsets, _SEGMENT_KEYS, "left")
        .groupBy(
            "conv_id", expr(f"coalesce(offset, 0) div {part_turns:d}").alias("part")
        )
        .agg(
            sort_array(collect_set(struct("turn", "digest", "role", "text"))).alias(
                "turns"
            )
        )
    )

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.before_role), turn["role"], lit(template.after_role)
        )
        return concat(header, turn["text"], lit(template.after_text))

    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        _trained_spans(col("turns"), template).alias("trained_spans"),
    )
