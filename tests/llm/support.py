"""Helpers for building small corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clearbook.sources.tables import table_path
from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ü".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text. Different seeds produce almost no overlapping phrases."""
    rng = random.Random(seed)
    syllable_counts = (rng.randint(1, 3) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=count)) for count in syllable_counts
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(partitions)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns to test for collisions with an operator's internal column names."""
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, without Spark."""
    table = pq.read_table(table_path(data_dir, name))
    return list(zip(*(table[column].to_pylist() for column in columns)))
