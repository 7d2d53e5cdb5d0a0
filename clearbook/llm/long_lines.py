"""Edit-distance self-join for long lines, with a threshold proportional to line length.

Lines are shuffled once into blocks of similar length and written to shared storage. Each task
builds a segment index for one block and probes it with the later blocks that may contain a match.
The text is therefore stored once regardless of how many blocks it is compared with, and a task
holds less than two blocks of text in memory.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from clearbook.llm.arrays import run_offsets
from clearbook.llm.frames import lookup, store
from clearbook.llm.segment_index import flag_near_duplicates
from clearbook.llm.segment_screen import SegmentPrefilter
from clearbook.llm.words import text_batches
from clearbook.operators.chains import one_task_each
from clearbook.scratch import SHUFFLE_CLEANUP_SETTINGS, temporary_folder
from clearbook.session import session_settings

# Length bands per octave (doubling of length). This gives at most a few thousand bands.
_BANDS_PER_OCTAVE = 256
_MIN_BLOCK_CHARS = 1 << 18
_MIN_BLOCKS_PER_CORE = 5
# Additional blocks are deferred to the next job to bound the query plan size.
_JOB_BLOCKS_PER_CORE = 16
# Without this cap, a batch of very long lines uses as much memory as a block in Spark and Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _length_band(length_col: str) -> Column:
    return floor(log2(length_col) * _BANDS_PER_OCTAVE)


def _block_at(offset: Column | int) -> Column:
    """Return the block id for a character offset within a band."""
    return (col("first") + floor((col("before") + offset) / col("room"))).cast("int")


def _assign_bands_to_blocks(lengths: DataFrame, block_chars: int) -> DataFrame:
    """Split each length octave into ordered, equal-sized blocks and locate each band in them."""
    bands = lengths.groupBy(_length_band("chars").alias("band")).agg(
        F.sum("chars").alias("size"),
        F.min("chars").alias("least"),
        F.max("chars").alias("most"),
    )
    bands = bands.withColumn("octave", floor(col("band") / _BANDS_PER_OCTAVE))
    octave_window = Window.partitionBy("octave")
    total_size = F.sum("size")
    num_cores = lengths.sparkSession.sparkContext.defaultParallelism
    target_size = total_size.over(Window.partitionBy()) / (
        _MIN_BLOCKS_PER_CORE * num_cores
    )
    capacity = least(lit(block_chars), greatest(target_size, lit(_MIN_BLOCK_CHARS)))
    prior_octaves = Window.orderBy("octave").rangeBetween(Window.unboundedPreceding, -1)
    prior_blocks = F.sum(when(col("before") == 0, col("blocks"))).over(prior_octaves)
    return (
        bands.withColumn(
            "before", total_size.over(octave_window.orderBy("band")) - col("size")
        )
        .withColumn("blocks", ceil(total_size.over(octave_window) / capacity))
        .withColumn("room", ceil(total_size.over(octave_window) / col("blocks")))
        .withColumn("first", zeroifnull(prior_blocks))
    )


def _get_candidate_block_ranges(
    bands: DataFrame, chars_per_edit: int
) -> list[tuple[int, int, int]]:
    """Return (block id, last candidate block id, maximum match length) for each block."""
    spans = bands.select(
        _block_at(0), _block_at(col("size") - 1), "least", "most"
    ).collect()
    spans.sort(key=itemgetter(2))
    max_lengths = {
        block: upper
        for first, last, _, upper in spans
        for block in range(first, last + 1)
    }
    limits = np.array(list(max_lengths.values()), np.int64)
    limits += limits // (chars_per_edit - 1)
    last_bands = np.searchsorted([span.least for span in spans], limits, "right") - 1
    return list(
        zip(
            max_lengths,
            (spans[band][1] for band in last_bands.tolist()),
            limits.tolist(),
        )
    )


def _write_blocks(
    lines: DataFrame, place: Sequence[str], num_blocks: int, path: str
) -> None:
    """Deduplicate lines, keeping the first occurrence, and write them partitioned by block.

    Writing half of the blocks at a time halves the shuffle files on disk.
    """
    spark = lines.sparkSession
    step = max(math.ceil(num_blocks / 2), 2 * spark.sparkContext.defaultParallelism)
    row_number = F.row_number().over(
        Window.partitionBy("block", "chars", "text").orderBy(*place)
    )
    for start in range(0, num_blocks, step):
        deduplicated = (
            lines.filter(col("block").between(start, start + step - 1))
            .repartitionById(min(step, num_blocks), "block")
            .withColumn("copy", row_number)
            .filter("copy = 1")
            .drop("copy")
        )
        writer = deduplicated.write.option("parquet.compression.codec.zstd.level", 1)
        with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            writer.parquet(path, "append", partitionBy="block", compression="zstd")


def _split_by_indexed_flag(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    for batch in text_batches(batches):
        is_indexed = batch["is_indexed"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(run_offsets(is_indexed).tolist()):
            yield is_indexed[start], batch[start:stop]


def _search_block(
    place: Sequence[str],
    chars_per_edit: int,
    block_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find near-duplicates among an indexed block and its probe rows, which must follow it."""

    def find_duplicates(
        candidate_mask: np.ndarray, probes: list[pa.RecordBatch]
    ) -> list[pa.RecordBatch]:
        rows = [*block.filter(candidate_mask).to_batches(), *probes]
        rows = pa.Table.from_batches(rows, block.schema)
        rows = rows.sort_by([(name, "ascending") for name in place])
        is_duplicate = flag_near_duplicates(
            rows["text"], rows["is_indexed"].to_numpy(), chars_per_edit
        )
        return rows.select(place).filter(is_duplicate).to_batches()

    # Arrow's memory pool retains allocations from earlier blocks.
    pa.default_memory_pool().release_unused()
    prefilter, buffer, buffer_bytes = None, [], 0
    for run_idx, (is_indexed, run) in enumerate(
        groupby(_split_by_indexed_flag(batches), itemgetter(0))
    ):
        if is_indexed and run_idx:
            raise RuntimeError(
                "A task must get one block first, and then its visitors."
            )
        if is_indexed:
            block = pa.Table.from_batches([rows for _, rows in run])
            prefilter = SegmentPrefilter(block["text"], chars_per_edit)
        elif prefilter is not None:
            for _, rows in run:
                buffer.append(rows.filter(prefilter.may_be_near(rows["text"])))
                if (
                    buffer_bytes := buffer_bytes + buffer[-1].nbytes
                ) > block_chars // 4:
                    yield from find_duplicates(prefilter.suspects, buffer)
                    buffer, buffer_bytes = [], 0
    if prefilter is not None:
        candidate_mask = prefilter.suspects
        del prefilter
        yield from find_duplicates(candidate_mask, buffer)
    pa.default_memory_pool().release_unused()


def near_long_lines(
    lines: DataFrame,
    place: Sequence[str],
    lengths: DataFrame,
    chars_per_edit: int,
    block_chars: int,
) -> DataFrame:
    """Return the `place` columns of each line that is a near-duplicate of an earlier line.

    `lines` has columns (..., chars, text), and `lengths` holds the `chars` of each distinct line.
    Only the first of any exact duplicates is compared. A line may be returned more than once.
    """
    spark = lines.sparkSession
    bands = lookup(_assign_bands_to_blocks(lengths, block_chars), "line-bands")
    block_ranges = _get_candidate_block_ranges(bands, chars_per_edit)
    duplicates = lines.select(*place).limit(0)
    if not block_ranges:
        return duplicates
    block_col = _block_at(pmod(xxhash64("text"), col("size"))).alias("block")
    lines = lines.withColumn("band", _length_band("chars")).join(bands, "band")
    lines = lines.select(*place, "chars", "text", block_col)
    search_fn = partial(_search_block, place, chars_per_edit, block_chars)
    with temporary_folder(spark, "line-blocks") as path:
        _write_blocks(lines, place, len(block_ranges), path)
        stored = spark.read.schema(lines.schema).parquet(path)
        indexed, probes = (
            stored.withColumn("is_indexed", lit(flag)) for flag in (True, False)
        )
        for job_ranges in batched(
            block_ranges, _JOB_BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
        ):
            task_inputs = [
                [
                    indexed.filter(f"block = {block}"),
                    probes.filter(
                        f"block > {block} and block <= {last} and chars <= {max_chars}"
                    ),
                ]
                for block, last, max_chars in job_ranges
            ]
            with one_task_each(task_inputs) as rows, session_settings(
                spark, _SMALL_BATCH_CONF
            ):
                rows = rows.select(*place, "is_indexed", "text")
                duplicates = duplicates.union(
                    store(
                        rows.mapInArrow(search_fn, duplicates.schema), "near-long-lines"
                    )
                )
    return duplicates
