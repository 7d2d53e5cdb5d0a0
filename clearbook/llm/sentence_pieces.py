"""SentencePiece encoding and decoding, with oversized documents distributed across tasks.

Encoding finds the best path through the piece lattice; see `piece_lattice`. A regular document fits
in one chunk and is encoded without a shuffle. A longer one goes through a max-plus parallel scan:

1. It is split into chunks at arbitrary character offsets, and the chunks are repartitioned.
2. Each chunk yields a small transfer matrix between its entry and exit states.
3. Only the matrices are grouped by document and multiplied pairwise in a tree reduction. The
   down-sweep then determines the state at every chunk boundary.
4. Each chunk traces its segment of the path between its entry and exit states.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    md5,
    octet_length,
    sort_array,
    struct,
    substr,
)
from sentencepiece import SentencePieceProcessor

from clearbook.llm.arrays import offsets_from_counts, slices_by_weight, to_list_array
from clearbook.llm.frames import explode_block_ids, select_id_and_text, require
from clearbook.llm.piece_lattice import SPACE, PieceLattice
from clearbook.llm.word_cache import BATCH_BYTES, WordCache
from clearbook.llm.words import text_batches
from clearbook.sizing import estimate_shuffle_tasks

CHUNK_CHARS = 1 << 16
_CHUNK_KEYS = ["row", "chunk"]
_IDS_PER_BATCH = 1 << 20


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring: max replaces sum, and sum replaces product."""
    return (left[:, :, None] + right).max(axis=1)


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's states before, between and after consecutive transfer matrices."""
    if len(matrices) == 1:
        return list(divmod(int(matrices[0].argmax()), matrices[0].shape[1]))
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = viterbi_states(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), (start, end) in zip(pairs, pairwise(outer_states)):
        states += [start, int((left[start] + right[:, end]).argmax())]
    return states + outer_states[len(pairs) :]


class _Decoder:
    """Decodes lists of token ids into text."""

    def __init__(self, model_bytes: bytes):
        model = SentencePieceProcessor(model_proto=model_bytes)

        def surface_form(token_id: int) -> bytes:
            if model.is_byte(token_id):
                return bytes.fromhex(model.id_to_piece(token_id)[3:-1])
            if model.is_control(token_id) or model.is_unknown(token_id):
                return model.decode([token_id]).encode()
            return model.id_to_piece(token_id).replace(SPACE, " ").encode()

        self._surfaces = pa.array(
            map(surface_form, range(model.get_piece_size())), pa.binary()
        )
        self._unknown = model.unk_id()
        self._prefix = b" " * model.normalize("a").startswith(SPACE)

    def _decode_slice(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        pieces = self._surfaces.take(np.where(is_known, flat_ids, self._unknown))
        offsets = offsets_from_counts(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(offsets, pieces), b"").to_pylist()
        texts = [
            text.removeprefix(self._prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        slices = list(
            slices_by_weight(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            )
        )
        return pa.concat_arrays(
            [self._decode_slice(id_lists[part]) for part in slices or [slice(0)]]
        )


def _encode(
    model: bytes,
    normalise: bool,
    decoder: _Decoder | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with `ids`, and add `decoded_text` if a decoder is given."""
    lattice = None
    for batch in text_batches(batches, BATCH_BYTES):
        if lattice is None:
            lattice = PieceLattice(model)
            cache = WordCache(lattice.best_paths)
        texts = batch["text"].to_pylist()
        if normalise:
            texts = [lattice.model.normalize(text) for text in texts]
        encoded = batch.drop_columns("text").append_column(
            "ids", cache.encode(lattice.words(texts))
        )
        yield (
            encoded.append_column("decoded_text", decoder.decode(encoded["ids"]))
            if decoder
            else encoded
        )


def _split_into_chunks(
    model: bytes, chunk_chars: int, margin: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Normalise each text and split it evenly, with `margin` characters of context on each side."""
    normalise = SentencePieceProcessor(model_proto=model).normalize
    for batch in batches:
        for row_idx in range(batch.num_rows):
            text = normalise(batch["text"][row_idx].as_py())
            num_chunks = max(1, -(-len(text) // chunk_chars))
            spans = list(
                pairwise(len(text) * i // num_chunks for i in range(num_chunks + 1))
            )
            yield pa.record_batch(
                {
                    "row": pa.repeat(batch["row"][row_idx], num_chunks),
                    "doc_id": pa.repeat(batch["doc_id"][row_idx], num_chunks),
                    "chunk": np.arange(num_chunks),
                    "before": [
                        text[max(0, start - margin) : start] for start, _ in spans
                    ],
                    "text": [text[start:stop] for start, stop in spans],
                    "after": [text[stop : stop + margin] for _, stop in spans],
                }
            )


def _compute_transfer_matrices(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's transfer matrix and how far each exit state extends into the next chunk."""
    lattice = None
    for batch in text_batches(batches):
        lattice = lattice or PieceLattice(model)
        chunks = batch.select(["before", "text", "after"]).to_pylist()
        matrices = [lattice.transfer_matrix(**chunk).tolist() for chunk in chunks]
        exit_states = (
            lattice.states(chunk["text"], chunk["after"]) for chunk in chunks
        )
        end_shifts = [[state.after for state in states] for states in exit_states]
        columns = [batch["row"], batch["chunk"], matrices, end_shifts]
        yield pa.record_batch(columns, [*_CHUNK_KEYS, "matrix", "reaches"])


def _choose_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Compute the character shifts that align one document's chunk boundaries with the best path."""
    chunks = chunks.sort_by("chunk")
    exit_states = viterbi_states(
        [np.array(matrix.as_py()) for matrix in chunks["matrix"]]
    )[1:]
    end_shifts = [
        shifts[state].as_py() for shifts, state in zip(chunks["reaches"], exit_states)
    ]
    columns = [chunks["row"], chunks["chunk"], [0, *end_shifts[:-1]], end_shifts]
    return pa.table(columns, [*_CHUNK_KEYS, "skip", "reach"])


def _encode_oversized_documents(
    texts: DataFrame, model: bytes, chunk_chars: int, margin: int
) -> DataFrame:
    keyed_docs = texts.withColumn("row", concat_ws(":", "doc_id", md5("text")))
    chunks = keyed_docs.mapInArrow(
        partial(_split_into_chunks, model, chunk_chars, margin),
        "row string, doc_id long, chunk long, before string, text string, after string",
    )
    # Apply the join's inferred not-null filter up front so both branches below reuse one shuffle.
    chunks = chunks.filter("row is not null and chunk is not null")
    # Fix the partition count: Spark would coalesce by byte size, a poor proxy for compute cost here.
    chunks = chunks.repartition(estimate_shuffle_tasks(texts), *_CHUNK_KEYS)
    chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    boundaries = (
        chunks.mapInArrow(
            partial(_compute_transfer_matrices, model),
            "row string, chunk long, matrix array<array<double>>, reaches array<long>",
        )
        .groupBy("row")
        .applyInArrow(
            _choose_chunk_boundaries, "row string, chunk long, skip long, reach long"
        )
    )
    aligned_text = substr(concat("text", F.left("after", "reach")), col("skip") + 1)
    encoded_chunks = (
        chunks.join(boundaries, _CHUNK_KEYS)
        .select(*_CHUNK_KEYS, "doc_id", "copies", aligned_text.alias("text"))
        .mapInArrow(
            partial(_encode, model, False, None),
            "row string, chunk long, doc_id long, copies long, ids array<int>",
        )
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    encoded_docs = encoded_chunks.groupBy("row", "doc_id", "copies").agg(
        flatten(sorted_chunks["ids"]).alias("ids")
    )
    return encoded_docs.withColumn("copy", explode_block_ids(col("copies"))).select(
        "doc_id", "ids"
    )


def encode_documents(
    docs: DataFrame,
    model_file: str,
    chunk_chars: int = CHUNK_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row of `docs` (doc_id, text) as `doc_id` and `ids`, matching SentencePiece.

    No BOS or EOS token is added. `chunk_chars` limits the work per task and does not affect the
    result. In a model without byte fallback, each unknown character becomes one unknown id;
    user-defined pieces get no precedence over others. `round_trip` adds a `decoded_text` column,
    avoiding the second Python worker per task that calling `decode_ids` on the result would start.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null `doc_id` are encoded
    like any other. Extra columns are ignored.
    """
    model = Path(model_file).read_bytes()
    margin = PieceLattice(model).longest
    require(
        chunk_chars >= 4 * margin,
        f"chunk_chars must be at least {4 * margin} for this model",
    )
    texts = select_id_and_text(docs)
    is_oversized = octet_length("text") > chunk_chars
    oversized_docs = _encode_oversized_documents(
        texts.filter(is_oversized), model, chunk_chars, margin
    )
    if round_trip:
        oversized_docs = oversized_docs.withColumn(
            "decoded_text", decode_ids("ids", model_file)
        )
    encode = partial(_encode, model, True, _Decoder(model) if round_trip else None)
    schema = "doc_id long, ids array<int>" + ", decoded_text string" * round_trip
    return texts.filter(~is_oversized).mapInArrow(encode, schema).union(oversized_docs)


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """Decode a column of token ids, recovering the original text up to the model's normalisation.

    Every model treats U+2581 as a space. A null list decodes to null, a null or out-of-vocabulary
    id to the model's unknown marker, and invalid UTF-8 to the replacement character.
    """
    decoder = _Decoder(Path(model_file).read_bytes())

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return arrow_udf(decode, "string")(ids)
