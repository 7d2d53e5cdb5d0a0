"""Run a corpus operator on a data directory: `python -m clearbook.llm JOB --data-dir DATA`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clearbook.llm import queries
from clearbook.session import build_session
from clearbook.sources.parquet import write_parquet

JOBS = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "licences": queries.licence_findings,
    "line-dedup": queries.documents_without_repeated_lines,
    "near-duplicates": queries.near_duplicate_documents,
    "sentence-pieces": queries.sentence_piece_round_trip,
    "pack": queries.packed_documents,
    "chat": queries.formatted_conversations,
    "neighbours": queries.nearest_embeddings,
    "top-products": queries.highest_inner_products,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write a job's result as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="clearbook.llm",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder of the Parquet tables"
    )
    parser.add_argument("--output", help="folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"clearbook-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
