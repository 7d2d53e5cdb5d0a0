"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Documents are tokenized once and split into pieces no longer than a window. A single shuffle
hash-partitions the pieces into bounded-size pools, so neither a hot source nor a very large
document causes task skew, and the result is independent of the input partitioning. Heavily
duplicated rows are first salted with a copy number to spread them across pools. Within a pool,
each window starts with the longest remaining piece and is filled as far as possible by solving
subset-sum over the remaining lengths.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from clearbook.llm.arrays import offsets_from_counts, from_list_array, concat_ranges
from clearbook.llm.frames import hash_to_block, select_id_and_text, lookup, require
from clearbook.llm.tokenizing import build_text_encoder
from clearbook.llm.word_cache import BATCH_BYTES
from clearbook.llm.words import ROW_BYTES, text_batches
from clearbook.sizing import shuffle_partitions

# Input text per pool: several hundred 4096-token windows, the last of which may be underfilled.
POOL_BYTES = 8 << 20
# Fraction of a pool that one row's duplicates may occupy before they are salted across all pools.
REPEAT_SHARE = 1 / 16

_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PACKED_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the count of each length that best fills `capacity`, given (length, count) pairs.

    Bit s of an integer bitset marks the sum s as reachable. Counts are split into powers of two,
    and the search stops at the first exact fit, so earlier lengths are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        remaining = min(count, capacity // length)
        quantity = 1
        while remaining:
            quantity = min(quantity, remaining)
            steps.append((length, quantity, reachable))
            reachable |= reachable << length * quantity & capacity_mask
            remaining = remaining - quantity
            quantity = 2 * quantity
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, quantity, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += quantity
            total -= length * quantity
    return selected


class _PendingPieces:
    """Parts of pieces awaiting packing, keyed by length. A part is (piece index, token offset)."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._parts: dict[int, list[tuple[int, int]]] = {}
        for piece_idx, length in enumerate(lengths):
            self.put(length, (piece_idx, 0))

    def put(self, length: int, part: tuple[int, int]) -> None:
        if length not in self._parts:
            insort(self.lengths, length)
        self._parts.setdefault(length, []).append(part)

    def take(self, length: int) -> tuple[int, int]:
        part = self._parts[length].pop()
        if not self._parts[length]:
            del (
                self._parts[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return part

    def counts(self, capacity: int) -> Iterator[tuple[int, int]]:
        """Return (length, count) pairs that fit, longest first to save short parts for later."""
        eligible_lengths = self.lengths[: bisect_right(self.lengths, capacity)]
        return (
            (length, len(self._parts[length])) for length in reversed(eligible_lengths)
        )


def pack_windows(
    lengths: Sequence[int], window: int, max_slack: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Pack pieces into windows, yielding each as a list of (piece index, token offset, length).

    If the best fit leaves more than `max_slack` unused, a piece is split to fill the gap.
    """
    pending = _PendingPieces(lengths)
    while pending.lengths:
        max_length = pending.lengths[-1]
        parts = [(*pending.take(max_length), max_length)]
        slack = window - max_length
        for length in solve_subset_sum(pending.counts(slack), slack).elements():
            parts.append((*pending.take(length), length))
            slack -= length
        if slack > max_slack and pending.lengths:
            max_length = pending.lengths[-1]
            piece_idx, offset = pending.take(max_length)
            parts.append((piece_idx, offset, slack))
            pending.put(max_length - slack, (piece_idx, offset + slack))
        yield parts


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return consecutive slices of `ids` with the given lengths as an Arrow binary array."""
    offsets = pa.array(
        offsets_from_counts(lengths) * ids.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
    )


def _tokenize_and_split(
    definition: str,
    window: int,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = build_text_encoder(definition)
    for batch in text_batches(batches, BATCH_BYTES):
        offsets, ids = from_list_array(encode(batch["text"]))
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // window)
        doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        start = window * concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - start, window)
        yield pa.record_batch(
            [
                batch["doc_id"].take(doc_idx),
                start,
                token_counts[doc_idx],
                _to_binary_array(ids, lengths),
            ],
            ["doc_id", "start", "doc_tokens", "ids"],
        )


def _pack_pool(
    pool: pa.Table, num_pools: int, window: int, max_slack: int, id_type: str
) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids = [np.frombuffer(piece, id_type) for piece in pool["ids"].to_pylist()]
    windows = list(pack_windows([len(piece) for piece in ids], window, max_slack))
    parts = [part for window_parts in windows for part in window_parts]
    piece_idx, token_offsets, lengths = np.array(parts).T
    part_counts = np.array([len(window_parts) for window_parts in windows])
    window_idx = np.repeat(np.arange(len(windows)), part_counts)
    pool_offsets = offsets_from_counts(lengths)[:-1]
    packed_ids = [ids[idx][start : start + count] for idx, start, count in parts]
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece_idx),
            "start": pool["start"].to_numpy()[piece_idx] + token_offsets,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(piece_idx),
            "sequence_id": window_idx * num_pools + pool["pool"][0].as_py(),
            "offset": pool_offsets
            - pool_offsets[offsets_from_counts(part_counts)[window_idx]],
            "ids": _to_binary_array(np.concatenate(packed_ids, dtype="<u4"), lengths),
        }
    )


def _number_duplicates(pieces: DataFrame, pool_bytes: int) -> DataFrame:
    """Number identical rows in a `copy` column, generated in ranges no larger than a pool."""
    step = greatest(floor(pool_bytes / (octet_length("ids") + ROW_BYTES)), lit(1))
    range_end = least(col("first") + step, "copies") - 1
    return (
        pieces.groupBy(*pieces.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("first", explode(sequence(lit(0), col("copies") - 1, step)))
        .repartition(shuffle_partitions(pieces.sparkSession), *pieces.columns, "first")
        .select(*pieces.columns, explode(sequence("first", range_end)).alias("copy"))
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 4096,
    end_id: int = 2,
    max_slack: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text), append `end_id`, and pack into sequences.

    Returns one row per piece: `doc_id`, `start` and `length` within the document, `doc_tokens`,
    `sequence_id`, `offset` within the sequence, and `ids` as little-endian uint32 values. Every
    token belongs to exactly one piece. A sequence holds at most `window` contiguous tokens, and all
    but the last in each pool have at most `max_slack` unused positions. Sequence ids are unique but
    not consecutive.

    A null or empty text produces only `end_id`. Duplicate rows and null ids are packed like any
    other row, other columns are ignored, and empty input returns no rows.
    """
    require(window > 0 and pool_bytes > 0, "window and pool_bytes must be positive")
    require(max_slack >= 0 and end_id >= 0, "max_slack and end_id must not be negative")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    texts = select_id_and_text(docs)
    hashed = texts.withColumn("row", xxhash64("doc_id", "text"))
    row_size = octet_length("text").cast("bigint") + ROW_BYTES
    is_skewed = F.sum(row_size) - F.max(row_size) > REPEAT_SHARE * pool_bytes
    key_sizes = hashed.groupBy("row").agg(
        F.sum(row_size).alias("bytes"), is_skewed.alias("is_heavy")
    )
    total_bytes, has_skew = key_sizes.agg(F.sum("bytes"), F.max("is_heavy")).first()
    num_pools = 1 + (total_bytes or 0) // pool_bytes

    def tokenize_to_pieces(df: DataFrame) -> DataFrame:
        tokenize_fn = partial(_tokenize_and_split, definition, window, end_id, id_type)
        return df.select("doc_id", "text").mapInArrow(tokenize_fn, _PIECE_SCHEMA)

    def assign_pools(pieces: DataFrame, *salt_cols: str) -> DataFrame:
        pool = hash_to_block(num_pools, "doc_id", "start", "ids", *salt_cols)
        return pieces.withColumn("pool", pool)

    if has_skew:
        hot_keys = lookup(key_sizes.filter("is_heavy").select("row"), "repeated-rows")
        salted = _number_duplicates(
            tokenize_to_pieces(hashed.join(hot_keys, "row", "left_semi")), pool_bytes
        )
        unsalted = tokenize_to_pieces(hashed.join(hot_keys, "row", "left_anti"))
        pooled = assign_pools(unsalted).unionByName(
            assign_pools(salted, "copy").drop("copy")
        )
    else:
        pooled = assign_pools(tokenize_to_pieces(texts))
    return (
        pooled.repartitionById(
            min(num_pools, shuffle_partitions(docs.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, num_pools, window, max_slack, id_type),
            _PACKED_PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    The ids are padded to `window` with `pad_id`, unless the token count is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
