"""Queries that run each corpus operator on a table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    size,
)

from clearbook.llm.ball_tree import top_inner_products
from clearbook.llm.chat import format_conversations
from clearbook.llm.frames import read_corpus_table
from clearbook.llm.licences import scan_licences
from clearbook.llm.line_dedup import remove_repeated_lines
from clearbook.llm.near_duplicates import near_duplicate_components
from clearbook.llm.packing import pack_documents
from clearbook.llm.prefix_forest import nearest_neighbours
from clearbook.llm.quality import QUALITY_THRESHOLD, QualityModel, fit_quality
from clearbook.llm.sentence_pieces import encode_documents
from clearbook.llm.supervision import is_held_out
from clearbook.llm.tokenizing import vocabulary_path
from clearbook.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on `data_dir`, excluding held-out labels."""
    return fit_toxicity(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on `data_dir`, excluding held-out labels."""
    return fit_quality(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    model = toxicity_model(spark, data_dir)
    return _predict(_read_documents(spark, data_dir), model.score(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and held-out flag."""
    model = quality_model(spark, data_dir)
    return _predict(_read_documents(spark, data_dir), model.score(), QUALITY_THRESHOLD)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise licence phrase and notice matches per document; `score` is the maximum coverage."""
    spans = col("spans")
    phrases = F.filter(spans, lambda span: span["is_phrase"])

    def format_labels(spans_col: Column) -> Column:
        return array_join(array_sort(array_distinct(spans_col["label"])), ",")

    return scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 similarity and flag the one to keep per cluster."""
    return near_duplicate_components(_read_documents(spark, data_dir), similarity=0.85)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences and reporting removals."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 4096-token sequences and return each chunk's position and token checksum."""
    chunks = pack_documents(docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into training sequences."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and the text decoded from them."""
    model_file = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_documents(
        _read_documents(spark, data_dir), model_file, round_trip=True
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "decoded_text")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and prefixes."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 approximate nearest neighbours by cosine similarity for every 50th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 integer inner products for every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20, scale=64.0
    )


HIGHEST_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM whole q JOIN whole v ON len(q.vector) = len(v.vector) AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""
