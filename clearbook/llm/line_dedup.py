"""Remove lines that are exact duplicates or near-duplicates of an earlier line in the corpus.

1. A single pass computes each line's fingerprint and segment keys. Identical lines are
   deduplicated, keeping the first occurrence.
2. Each short line is split into `max_edits + 1` segments; any near-duplicate must contain one of
   them at nearly the same offset. Each line probes the segments of lines of compatible length. Only
   lines that share a key are fetched and verified with a banded bit-parallel edit distance.
3. Each bucket is verified in bounded-size blocks, and a line's search stops at its first earlier
   match. In multi-block buckets, unmatched lines are also compared against the other blocks, after
   a lossless secondary split that ignores what the bucket's lines have in common. Candidate pairs
   are never shuffled.
4. Long lines allow more edits, and the key count would grow cubically with the edit limit. They are
   therefore partitioned into blocks by length, and their segments are indexed and probed within a
   task. Blocks are written once, and each task reads those that may contain a match (`long_lines`).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clearbook.llm.arrays import (
    offsets_from_counts,
    parent_indices,
    concat_ranges,
    to_list_array,
    rebatch_by_group,
)
from clearbook.llm.edit_distance import (
    ParityFilter,
    code_points,
    segment_keys,
    is_within_edit_distance,
)
from clearbook.llm.frames import (
    hash_to_block,
    explode_block_ids,
    select_id_and_text,
    lookup,
    require,
    store,
)
from clearbook.llm.long_lines import near_long_lines
from clearbook.llm.words import text_batches, text_slices

# Maximum number of long-line characters indexed by one task.
BLOCK_CHARS = 64 << 20
# Drop a line's duplicates before the shuffle if they would exceed this fraction of a block.
_FREQUENT_SHARE = 1 / 256

# Rows are keyed by ID and text hash, because different texts may share an ID.
_ROW_KEYS = ["doc_id", "version"]
_LINE_KEYS = [*_ROW_KEYS, "line_no"]
_TILE_KEYS = ["key", "block", "open_block"]
_LINE_SCHEMA = "doc_id long, version long, line_no int"
_STATS_COLUMNS = ("n_lines", "exact_repeats", "near_repeats")
_NON_BLANK_PATTERN = r"[^\t-\r ]"


def _fingerprints(texts: pa.Array) -> np.ndarray:
    """Return two rows of hashes matching Spark's `xxhash64(text)` and `xxhash64(text, text)`."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    high = [xxhash.xxh64_intdigest(line, 42) for line in encoded]
    low = list(map(xxhash.xxh64_intdigest, encoded, high))
    return np.array([high, low], np.uint64).view(np.int64)


def _extract_line_features(
    max_edits: int, short: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the position, fingerprint and length of each non-blank line.

    Segment keys and text are included only for lines whose length is in `short`.
    """
    for batch in text_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        line_counts = doc_lines.value_lengths().to_numpy()
        lines = batch.select(_ROW_KEYS).take(
            parent_indices(offsets_from_counts(line_counts))
        )
        lines = lines.append_column(
            "line_no", pa.array(concat_ranges(0, line_counts), pa.int32())
        )
        is_non_blank = pc.match_substring_regex(doc_lines.flatten(), _NON_BLANK_PATTERN)
        lines = lines.filter(is_non_blank)
        texts = doc_lines.flatten().filter(is_non_blank)
        for chunk in text_slices(texts):
            lengths = pc.utf8_length(texts[chunk]).to_numpy().astype(np.int64)
            is_short = (short.start <= lengths) & (lengths < short.stop)
            short_texts = texts[chunk].take(
                pa.array(np.arange(len(lengths)), mask=~is_short)
            )
            keys = segment_keys(short_texts.drop_null().to_pylist(), max_edits)
            keys = to_list_array(
                offsets_from_counts(is_short * keys.shape[1]), keys.ravel()
            )
            yield pa.record_batch(
                [
                    *lines[chunk].columns,
                    *_fingerprints(texts[chunk]),
                    lengths,
                    keys,
                    short_texts,
                ],
                [*_LINE_KEYS, "high", "low", "chars", "keys", "text"],
            )


def _find_tile_duplicates(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of `is_open` lines that are near-duplicates of an earlier line in their tile.

    Rows within each tile must be in corpus order.
    """
    for batch, offsets in rebatch_by_group(text_batches(batches), _TILE_KEYS):
        lines = batch["text"].to_pylist()
        tile_start = offsets[parent_indices(offsets)]
        is_segment = batch["is_segment"].to_numpy(zero_copy_only=False)
        parity_filter = ParityFilter(lines)
        is_duplicate = np.zeros(len(lines), bool)
        pending = np.flatnonzero(batch["is_open"].to_numpy(zero_copy_only=False))
        lag = 1
        while len(
            pending := pending[
                ~is_duplicate[pending] & (pending - lag >= tile_start[pending])
            ]
        ):
            is_candidate = is_segment[pending] | is_segment[pending - lag]
            is_candidate &= parity_filter.may_be_within(
                pending, pending - lag, max_edits
            )
            for i in pending[is_candidate].tolist():
                line, earlier = lines[i], lines[i - lag]
                is_duplicate[i] = line != earlier and is_within_edit_distance(
                    line, earlier, max_edits
                )
            lag += 1
        yield batch.select(_LINE_KEYS).filter(is_duplicate)


def _search_tiles(tiles: DataFrame, max_edits: int) -> DataFrame:
    df = tiles.select(*_TILE_KEYS, *_LINE_KEYS, "is_segment", "is_open", "text")
    df = df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, *_LINE_KEYS)
    return store(
        df.mapInArrow(partial(_find_tile_duplicates, max_edits), _LINE_SCHEMA),
        "near-lines",
    )


def _char_class_hashes(text_col: str, max_edits: int) -> Column:
    """Partition the alphabet into `2 * max_edits + 1` classes and hash a line's characters in each.

    An edit affects at most two classes, so near-duplicates share at least one of these hashes.
    """
    num_classes = 2 * max_edits + 1

    def hash_line(line: str) -> list[int]:
        points = code_points([line])[1]
        class_ids = points % num_classes
        return [
            xxhash.xxh3_64_intdigest(points[class_ids == i], i) >> 1
            for i in range(num_classes)
        ]

    def hash_lines(lines: pa.Array) -> pa.Array:
        return pa.array(map(hash_line, lines.to_pylist()), pa.list_(pa.int64()))

    return arrow_udf(hash_lines, "array<long>")(text_col)


def _across_blocks(
    candidates: DataFrame, matched: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Compare lines of multi-block buckets that are not yet `matched` with all possible matches."""
    bucketed_lines = (
        candidates.join(
            matched.distinct().withColumn("found", lit(True)), _LINE_KEYS, "left"
        )
        .withColumn("part", explode(_char_class_hashes("text", max_edits)))
        .withColumns({"key": xxhash64("key", "part"), "is_open": col("found").isNull()})
        .select("key", *_LINE_KEYS, "is_segment", "is_open", "text")
    )
    bucketed_lines = store(bucketed_lines, "crowded-lines")
    block_counts = (
        bucketed_lines.groupBy("key")
        .agg(count("*").alias("lines"), count_if("is_open").alias("open"))
        .filter("lines > 1 and open > 0")
        .select(
            "key",
            ceil(col("lines") / block_lines).alias("blocks"),
            ceil(col("open") / block_lines).alias("open_blocks"),
        )
    )
    bucketed_lines = bucketed_lines.join(
        lookup(block_counts, "crowded-line-grid"), "key"
    )
    query_lines = (
        bucketed_lines.filter("is_open")
        .withColumn("open_block", hash_to_block(col("open_blocks"), *_LINE_KEYS))
        .withColumn("block", explode_block_ids(col("blocks")))
    )
    reference_lines = bucketed_lines.withColumns(
        {"block": hash_to_block(col("blocks"), *_LINE_KEYS), "is_open": lit(False)}
    ).withColumn("open_block", explode_block_ids(col("open_blocks")))
    return _search_tiles(query_lines.unionByName(reference_lines), max_edits)


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Return the keys of lines within `max_edits` of an earlier line.

    The input lines must be distinct. A line may appear more than once in the result.
    """
    probes = lines.select(*_LINE_KEYS, posexplode("keys").alias("probe", "key"))
    probes = probes.withColumn("is_segment", col("probe") <= max_edits)
    buckets = (
        probes.groupBy("key")
        .agg(count("*").alias("lines"), F.max("is_segment").alias("has_segment"))
        .filter("lines > 1 and has_segment")
        .select("key", ceil(col("lines") / block_lines).alias("blocks"))
    )
    buckets = lookup(buckets, "line-buckets")
    buckets_by_line = (
        probes.join(buckets, "key")
        .groupBy(*_LINE_KEYS)
        .agg(collect_set(struct("key", "is_segment", "blocks")).alias("wanted"))
    )
    candidates = lines.join(lookup(buckets_by_line, "wanted-lines"), _LINE_KEYS)
    candidates = candidates.select(*_LINE_KEYS, "text", inline("wanted"))
    tile_columns = {
        "block": hash_to_block(col("blocks"), *_LINE_KEYS),
        "open_block": lit(0),
        "is_open": lit(True),
    }
    matched = _search_tiles(candidates.withColumns(tile_columns), max_edits)
    if buckets.filter("blocks > 1").isEmpty():
        return matched
    multi_block_candidates = candidates.filter("blocks > 1")
    return matched.union(
        _across_blocks(multi_block_candidates, matched, max_edits, block_lines)
    )


def _extract_long_lines(
    docs: DataFrame, frequent_lines: DataFrame, min_chars: int
) -> DataFrame:
    """Return lines of at least `min_chars`, keeping only the first occurrence of `frequent_lines`."""
    return (
        docs.select(
            *_ROW_KEYS, posexplode(split("text", "\n")).alias("line_no", "text")
        )
        .withColumn("chars", length("text"))
        .filter((col("chars") >= min_chars) & col("text").rlike(_NON_BLANK_PATTERN))
        .withColumns({"high": xxhash64("text"), "low": xxhash64("text", "text")})
        .join(frequent_lines, ["high", "low"], "left")
        .filter(col("first").isNull() | (struct(*_LINE_KEYS) == col("first")))
        .select(*_LINE_KEYS, "chars", "text")
    )


def _find_duplicate_lines(
    docs: DataFrame,
    max_edits: int,
    min_chars: int,
    block_lines: int,
    chars_per_edit: int,
    block_chars: int,
) -> DataFrame:
    """Return the exact and near-duplicate line numbers for each document that has duplicates."""
    texts = (
        select_id_and_text(docs)
        .filter("doc_id is not null")
        .withColumn("version", xxhash64("text"))
    )
    short = range(min_chars, chars_per_edit * (max_edits + 1))
    lines = texts.mapInArrow(
        partial(_extract_line_features, max_edits, short),
        f"{_LINE_SCHEMA}, high long, low long, chars long, keys array<long>, text string",
    )
    lines = store(lines, "lines")
    line_key = struct(*_LINE_KEYS)
    duplicate_chars = (F.sum("chars") - F.min("chars")).alias("copied")
    first_seen = lines.groupBy("high", "low").agg(
        F.min(line_key).alias("first"), duplicate_chars
    )
    first_seen = lookup(first_seen.filter("copied > 0"), "first-lines")
    lines = lines.join(first_seen, ["high", "low"], "left")
    is_exact = coalesce(line_key != col("first"), lit(False))
    lines = lines.withColumn("is_exact", is_exact)
    exact_dups = lines.filter("is_exact").select(*_LINE_KEYS, "is_exact")
    distinct_lines = lines.filter("not is_exact")
    near_dups = _find_near_duplicate_lines(
        distinct_lines.filter("text is not null"), max_edits, block_lines
    )
    # Include the longest short lines, since they can be near-duplicates of long lines.
    min_candidate_chars = max(min_chars, short.stop - max_edits - 1)
    frequent_lines = first_seen.filter(col("copied") > block_chars * _FREQUENT_SHARE)
    long_lines = _extract_long_lines(
        texts, lookup(frequent_lines, "frequent-lines"), min_candidate_chars
    )
    lengths = distinct_lines.filter(col("chars") >= min_candidate_chars).select("chars")
    near_dups = near_dups.union(
        near_long_lines(long_lines, _LINE_KEYS, lengths, chars_per_edit, block_chars)
    )

    def collect_line_numbers(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("line_no"))))

    return (
        exact_dups.union(near_dups.withColumn("is_exact", lit(False)))
        .groupBy(*_ROW_KEYS)
        .agg(
            collect_line_numbers(col("is_exact")).alias("exact"),
            collect_line_numbers(~col("is_exact")).alias("near"),
        )
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    block_lines: int = 1024,
    chars_per_edit: int = 20,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return every row of `docs` (doc_id, text, ...) with exact and near-duplicate lines removed.

    Lines are split on line feeds and ordered by `doc_id`, then by position. A line is removed if it
    is an exact duplicate or near-duplicate of any earlier line, even one that was itself removed.
    Two lines are near-duplicates if both have at least `min_chars` characters and their Levenshtein
    distance is within the limit: one edit per `chars_per_edit` characters of the longer line, or
    `max_edits`, whichever is greater. Blank lines are kept. `block_lines` and `block_chars` limit
    the work per task and do not affect the result.

    Adds `n_lines` (the count before removal) and the zero-based line numbers `exact_repeats` and
    `near_repeats`. Input columns with these names are replaced; all others are passed through. Null
    text stays null and has no lines, and text with every line removed becomes empty. Rows with a
    null ID are excluded from matching. Duplicate rows get the same result; different texts with the
    same ID are ordered by their hashes.
    """
    require(
        0 <= 2 * max_edits < min_chars,
        "max_edits must be from 0 to under half of min_chars",
    )
    require(
        block_lines > 0 and block_chars > 0,
        "block_lines and block_chars must be positive",
    )
    require(chars_per_edit > 2, "chars_per_edit must be over 2")
    duplicates = _find_duplicate_lines(
        docs, max_edits, min_chars, block_lines, chars_per_edit, block_chars
    )
    duplicates = lookup(duplicates, "repeated-lines")
    df = docs.drop(*_STATS_COLUMNS).select(
        struct("*").alias("row"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("version"),
    )
    df = df.join(duplicates, _ROW_KEYS, "left").withColumn(
        "lines", split("row.text", "\n")
    )
    n_lines = zeroifnull(array_size("lines"))
    empty_array = array().cast("array<int>")
    retained_indices = array_except(
        sequence(lit(0), n_lines - 1), concat("exact", "near")
    )

    def join_retained_lines(lines: Column) -> Column:
        return array_join(transform(retained_indices, lambda i: get(lines, i)), "\n")

    # Bind the array to a lambda variable; otherwise a downstream filter on the result would split
    # the text once per line.
    deduplicated_text = transform(array("lines"), join_retained_lines)[0]
    text = when(col("exact").isNull(), col("row.text")).otherwise(deduplicated_text)
    return df.select(
        col("row").withField("text", text).alias("row"),
        n_lines.cast("bigint").alias("n_lines"),
        coalesce("exact", empty_array).alias("exact_repeats"),
        coalesce("near", empty_array).alias("near_repeats"),
    ).select("row.*", *_STATS_COLUMNS)
