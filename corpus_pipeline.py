"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Both classifiers
are trained on that directory's documents and labels, because the labels describe the original
texts. All stages except the last preserve their input columns.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from clearbook.llm.frames import read_corpus_table, store, materialize_at
from clearbook.llm.line_dedup import remove_repeated_lines
from clearbook.llm.near_duplicates import drop_near_duplicates
from clearbook.llm.queries import packing_layout, quality_model, toxicity_model
from clearbook.llm.quality import filter_by_quality
from clearbook.llm.toxicity import drop_toxic
from clearbook.scratch import temporary_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept as non-toxic."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including all null, empty and blank texts."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop any documents left blank as a result.

    Documents with no lines removed, including null and empty ones, pass through unchanged. For the
    rest, `n_chars` is recomputed from the new text if the column exists.
    """
    cleaned_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    has_removed_lines = size("exact_repeats") + size("near_repeats") > 0
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        cleaned_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
        .select(
            when(has_removed_lines, updated_row).otherwise(col("original")).alias("row")
        )
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts with no words never match and are kept. Rows sharing an ID are kept or dropped together.
    """
    return drop_near_duplicates(docs, similarity=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. A null or empty text yields only an EOS token."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage.

    Each intermediate result is deleted as soon as the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in intermediate_stages:
            with cleanup_stack.pop_all():
                stage_dir = cleanup_stack.enter_context(
                    temporary_folder(spark, f"after-{name}")
                )
                docs = materialize_at(
                    stage(spark, docs, sf_dir), f"{stage_dir}/documents"
                )
        return store(last_stage(spark, docs, sf_dir), last_name)
