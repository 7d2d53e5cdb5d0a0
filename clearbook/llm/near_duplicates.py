"""Near-duplicate document detection by min-max hashing, verified against full shingle sets.

1. A single pass computes each document's shingle set fingerprint and the LSH band keys of its
   min-max signature. Identical sets are deduplicated to one representative.
2. LSH buckets are merged into neighbourhoods around highly connected documents, so each text is
   shuffled about once rather than once per band.
3. Each neighbourhood is compared exactly, in bounded-size blocks that all include its anchor. A
   block emits at most one link per document rather than every matching pair.
4. In a multi-block neighbourhood, documents linked to the anchor are resolved. For each remaining
   document, the number of shingles unique to it bounds the size of any match. It is compared only
   with blocks in that size range, which is usually empty for a copy with unique edits.
5. The links are merged into connected components on the cluster.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
)

from clearbook.llm.arrays import (
    offsets_from_counts,
    mix64,
    parent_indices,
    run_offsets,
    to_list_array,
    rebatch_by_group,
)
from clearbook.llm.components import connected_components
from clearbook.llm.frames import (
    hash_to_block,
    explode_block_ids,
    select_id_and_text,
    lookup,
    require,
    store,
)
from clearbook.llm.shingles import (
    BAND_ROWS,
    band_count,
    band_keys,
    min_max_signatures,
    shingle_sets,
    similarity_roots,
)
from clearbook.llm.words import text_batches

# A block holds about `block_docs` documents. A document above this shingle count counts as several.
_DOC_SHINGLES = 1024
# Sets share a size class if their sizes differ by less than roughly this factor.
_SIZE_STEP = 1.01
_SIZE_CLASS_KEYS = ["centre", "size_class"]
_TILE_KEYS = [*_SIZE_CLASS_KEYS, "block", "stray_block"]


def _compute_sketches(
    width: int, bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        offsets, shingles = shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        fingerprint = np.zeros((2, len(sizes)), np.uint64)
        fingerprint[:, sizes > 0] = np.add.reduceat(
            [shingles, mix64(shingles)], starts, axis=1
        )
        keys = band_keys(min_max_signatures(starts, shingles, bands * BAND_ROWS // 2))
        buckets = to_list_array(offsets_from_counts(bands * (sizes > 0)), keys.ravel())
        yield pa.record_batch(
            [batch["doc_id"], sizes, *fingerprint.view(np.int64), buckets],
            ["doc_id", "n_shingles", "set_high", "set_low", "buckets"],
        )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Group documents into neighbourhoods so that those in the same bucket share a centre.

    Returns `centre`, `doc_id`, `n_shingles` and `weight`, the total size of a document's shared
    buckets. Each bucket is assigned to the highest-weight document within two hops.
    """

    def explode_buckets(docs: DataFrame) -> DataFrame:
        return docs.withColumn("bucket", explode("buckets")).drop("buckets")

    def with_bucket_leader(docs: DataFrame, candidate: Column) -> DataFrame:
        leaders = (
            explode_buckets(docs).groupBy("bucket").agg(F.max(candidate).alias("best"))
        )
        return explode_buckets(docs).join(lookup(leaders, "bucket-leaders"), "bucket")

    buckets = collect_set("bucket").alias("buckets")
    bucket_sizes = (
        explode_buckets(sketches).groupBy("bucket").count().filter("count > 1")
    )
    shared = explode_buckets(sketches).join(
        lookup(bucket_sizes, "bucket-sizes"), "bucket"
    )
    weighted = shared.groupBy("doc_id", "n_shingles").agg(
        F.sum("count").alias("weight"), buckets
    )
    first_hop = with_bucket_leader(
        store(weighted, "candidates"), struct("weight", "doc_id")
    )
    member_cols = ["doc_id", "n_shingles", "weight"]
    doc_leaders = first_hop.groupBy(*member_cols).agg(
        F.max("best").alias("leader"), buckets
    )
    second_hop = with_bucket_leader(store(doc_leaders, "led-candidates"), col("leader"))
    return second_hop.select(
        col("best.doc_id").alias("centre"), *member_cols
    ).distinct()


def _link_tiles(
    width: int, similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_group(batches, _TILE_KEYS):
        root_indices = [
            start + similarity_roots(rows["text"][start:stop], width, similarity)
            for start, stop in zip(offsets, offsets[1:])
        ]
        doc_ids = rows["doc_id"].to_numpy()
        root_ids = doc_ids[np.concatenate(root_indices)]
        links = pa.record_batch(
            [rows["centre"], doc_ids, root_ids], ["centre", "doc_id", "root"]
        )
        yield links.filter(doc_ids != root_ids)


def _count_shingle_frequencies(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles with their document frequency and one source doc id."""
    for batch in text_batches(batches):
        offsets, shingles = shingle_sets(batch["text"], width)
        order = shingles.argsort()
        runs = run_offsets(shingles[order])
        first_indices = order[runs[:-1]]
        doc_ids = batch["doc_id"].take(parent_indices(offsets)[first_indices])
        columns = [shingles[first_indices].view(np.int64), np.diff(runs), doc_ids]
        yield pa.record_batch(columns, ["shingle", "holders", "doc_id"])


class _CandidateVerifier:
    """Verifies candidates and emits links that span each neighbourhood's connected components."""

    def __init__(
        self, texts: DataFrame, width: int, similarity: Fraction, block_docs: int
    ):
        self._texts = texts
        self._width = width
        self._similarity = similarity
        doc_cost = greatest("n_shingles", lit(_DOC_SHINGLES))
        # Allocate at most one block per two documents, regardless of their length.
        self._blocks = least(
            ceil(F.sum(doc_cost) / (block_docs * _DOC_SHINGLES)), ceil(count("*") / 2)
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Return the verified links as (`doc_id`, `root`) rows."""
        plan = members.groupBy("centre").agg(
            self._blocks.alias("blocks"),
            F.max(struct("weight", "doc_id"))["doc_id"].alias("anchor"),
        )
        members = members.join(lookup(plan, "neighbourhood-plan"), "centre")
        is_anchor = col("doc_id") == col("anchor")
        anchors = members.filter(is_anchor).withColumn(
            "block", explode_block_ids(col("blocks"))
        )
        non_anchors = members.filter(~is_anchor).withColumn(
            "block", hash_to_block(col("blocks"), "doc_id")
        )
        default_keys = dict.fromkeys(["size_class", "stray_block"], lit(0))
        links = self._compare(
            anchors.unionByName(non_anchors).withColumns(default_keys)
        )
        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            links = links.unionByName(self._across_blocks(multi_block_members, links))
        return links.select("doc_id", "root")

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Link each document to the first in its component per tile, sorting the anchor first."""
        rows = (
            tiles.select(*_TILE_KEYS, "anchor", "doc_id")
            .join(self._texts, "doc_id")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, col("doc_id") != col("anchor"), "doc_id")
        )
        link_fn = partial(_link_tiles, self._width, self._similarity)
        return store(
            rows.mapInArrow(link_fn, "centre long, doc_id long, root long"), "links"
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Keep members that could match another, adding match size bounds `least` and `most`.

        A set of n shingles, `own` of them unique to it, shares at most s = n - own with a set of
        size m. A similarity of t therefore requires s >= t * n and t * n <= m <= s / t - own.
        """
        texts = self._texts.join(members, "doc_id", "left_semi")
        unique_counts = (
            texts.mapInArrow(
                partial(_count_shingle_frequencies, self._width),
                "shingle long, holders long, doc_id long",
            )
            .groupBy("shingle")
            .agg(F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )
        # The bound only holds for a single set, so ids with multiple texts are not pruned.
        single_text_ids = texts.groupBy("doc_id").count().filter("count = 1")
        numerator, denominator = self._similarity.as_integer_ratio()
        size_bounds = {
            "least": expr(
                f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
            ),
            "most": expr(f"(n_shingles - own) * {denominator} div {numerator} - own"),
        }
        return (
            members.join(
                unique_counts.join(single_text_ids, "doc_id", "left_semi"),
                "doc_id",
                "left",
            )
            .fillna({"own": 0})
            .withColumns(size_bounds)
            .filter("n_shingles - own >= least")
            .drop("own", "blocks")
        )

    def _across_blocks(
        self, multi_block_members: DataFrame, links: DataFrame
    ) -> DataFrame:
        def get_size_class(size_col: str) -> Column:
            return floor(log(_SIZE_STEP, size_col))

        with_roots = self._linkable(multi_block_members).join(
            links, ["centre", "doc_id"], "left"
        )
        members = store(with_roots, "crowded")
        candidates = members.withColumn("size_class", get_size_class("n_shingles"))
        unresolved = members.filter(
            coalesce("root", "doc_id") != col("anchor")
        ).withColumn(
            "size_class",
            explode(sequence(get_size_class("least"), get_size_class("most"))),
        )
        unresolved_blocks = unresolved.groupBy(*_SIZE_CLASS_KEYS).agg(
            self._blocks.alias("stray_blocks")
        )
        candidate_blocks = candidates.groupBy(*_SIZE_CLASS_KEYS).agg(
            self._blocks.alias("blocks")
        )
        grid = lookup(
            unresolved_blocks.join(candidate_blocks, _SIZE_CLASS_KEYS), "crowded-grid"
        )
        unresolved = (
            unresolved.join(grid, _SIZE_CLASS_KEYS)
            .withColumn("stray_block", hash_to_block(col("stray_blocks"), "doc_id"))
            .withColumn("block", explode_block_ids(col("blocks")))
        )
        candidates = (
            candidates.join(grid, _SIZE_CLASS_KEYS)
            .withColumn("block", hash_to_block(col("blocks"), "doc_id"))
            .withColumn("stray_block", explode_block_ids(col("stray_blocks")))
        )
        return self._compare(unresolved.unionByName(candidates).distinct())


def near_duplicate_components(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    block_docs: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` per row of `docs` (doc_id, text).

    A-Z are lowercased and words are split on ASCII whitespace. Each document is represented by its
    distinct shingles of `shingle_words` words; a shorter text forms a single shingle. Documents are
    linked if their Jaccard similarity is at least `similarity`, and `miss_chance` is the false
    negative probability at that threshold. `component_id` is the smallest id in the connected
    component, and that document is kept. `block_docs` bounds the work per task and does not affect
    the result.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are also
    never linked, and are kept with a null component. Rows with the same id form one node and are
    kept or dropped together. Other columns are ignored.
    """
    require(0 < similarity <= 1, "similarity must be above 0 and at most 1")
    require(0 < miss_chance < 1, "miss_chance must lie between 0 and 1")
    require(
        shingle_words > 0 and block_docs > 0,
        "shingle_words and block_docs must be positive",
    )
    texts = select_id_and_text(docs)
    sketches = texts.mapInArrow(
        partial(_compute_sketches, shingle_words, band_count(similarity, miss_chance)),
        "doc_id long, n_shingles long, set_high long, set_low long, buckets array<long>",
    )
    sketches = store(sketches, "sketches")

    dedup_keys = ["n_shingles", "set_high", "set_low"]
    valid_sketches = sketches.filter("n_shingles > 0 and doc_id is not null")
    set_counts = valid_sketches.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    valid_sketches = valid_sketches.join(
        lookup(set_counts.filter("n > 1").drop("n"), "equal-sets"), dedup_keys, "left"
    )
    exact_links = valid_sketches.filter("doc_id > first").select("doc_id", "first")
    representatives = valid_sketches.filter("first is null or doc_id = first")

    members = store(
        _build_neighbourhoods(
            representatives.select("doc_id", "n_shingles", "buckets")
        ),
        "neighbourhoods",
    )
    candidate_ids = lookup(members.select("doc_id").distinct(), "candidate-ids")
    candidates = store(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(), "candidate-texts"
    )
    threshold = Fraction(similarity).limit_denominator(10**6)
    links = _CandidateVerifier(candidates, shingle_words, threshold, block_docs).links(
        members
    )

    components = connected_components(exact_links.union(links)).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the rows of `docs` with the smallest id in their component, preserving all columns."""
    duplicate_ids = (
        near_duplicate_components(docs, similarity).filter("not kept").select("doc_id")
    )
    duplicate_ids = lookup(duplicate_ids, "near-duplicates")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
