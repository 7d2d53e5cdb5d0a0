"""Command-line interface with one subcommand per job."""

import argparse
import logging
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from clearbook import catalog
from clearbook.errors import ReconciliationError
from clearbook.functions.rules import ALL_RULES, STANDARD_RULES
from clearbook.operators.aggregates import CUSTOMER_KEYS
from clearbook.plans import (
    etl,
    file_stream,
    follow_up,
    load_test,
    orders,
    topic,
    tuning,
)
from clearbook.plans.customers import get_latest_customer_records
from clearbook.schemas import CUSTOMER, TRANSACTION
from clearbook.session import build_session
from clearbook.sources import synthetic
from clearbook.sources.csv_files import read_csv, write_csv
from clearbook.sources.filesystem import require_input
from clearbook.sources.parquet import read_parquet, write_parquet
from clearbook.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from clearbook.streaming import hourly, ingest, totals, versions
from clearbook.streaming.runtime import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    START_POSITIONS,
    StreamConfig,
    await_termination,
)

log = logging.getLogger(__name__)

STREAMS = {
    "dead-letters": ingest.start_ingest_with_dead_letters,
    "status-history": totals.start_status_history,
    "hourly-totals": hourly.start_hourly_totals,
    "first-seen": versions.start_first_seen,
    "current-versions": versions.start_version_upsert,
    "corrected-totals": versions.start_corrected_totals,
}
STREAMS_WITH_CUSTOMERS = {
    "enrich": ingest.start_enrichment,
    "customer-ranking": totals.start_customer_ranking,
}


def _build_topic(args: argparse.Namespace) -> Topic:
    if args.topic_folder:
        return FolderTopic(
            f"{args.topic_folder}/{args.topic}", args.topic, dict(args.option)
        )
    return KafkaTopic(args.brokers, args.topic, dict(args.option))


def _build_stream_config(args: argparse.Namespace) -> StreamConfig:
    return StreamConfig(args.checkpoint, args.trigger, args.start)


def _read_csv_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    transactions = read_csv(spark, args.transactions, TRANSACTION)
    return transactions, read_csv(spark, args.customers, CUSTOMER)


def _explain(steps: Mapping[str, DataFrame]) -> None:
    for name, step in steps.items():
        print(f"## {name}")
        step.explain("formatted")


def write_sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic customers and transactions, including bad records, as CSV."""
    write_csv(
        synthetic.synthetic_customers(spark, args.customers), f"{args.output}/customers"
    )
    transactions = synthetic.sample_transactions(
        spark, args.transactions, args.customers
    )
    write_csv(transactions, f"{args.output}/transactions")


def run_etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, deduplicate, enrich and summarise CSV files, and verify the outputs."""
    if args.explain:
        _explain(etl.etl_steps(*_read_csv_inputs(spark, args), args.rules))
        return
    result = etl.run_etl_on_files(
        spark, args.transactions, args.customers, args.output, args.rules
    )
    result.outputs.show(truncate=False)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the initial load if none exists or, with --name, apply an incremental load."""
    transactions, raw_customers = _read_csv_inputs(spark, args)
    outputs = follow_up.StoredOutputs(spark, args.output)
    if args.name is None:
        outputs.open(transactions, get_latest_customer_records(raw_customers))
    else:
        log.info(
            "%s",
            outputs.apply(
                transactions, args.name, get_latest_customer_records(raw_customers)
            ),
        )


def reconcile_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match raw orders to customers, and check that none was lost or multiplied."""
    if args.explain:
        _explain(orders.order_steps(*_read_csv_inputs(spark, args)))
        return
    result = orders.reconcile_order_files(
        spark, args.transactions, args.customers, args.output
    )
    result.counts.show(truncate=False)
    result.unmapped_preview.show(truncate=False)
    if result.failed_checks:
        raise ReconciliationError(f"These checks do not hold: {result.failed_checks}")


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish records from transaction CSV files to a topic as JSON."""
    topic.publish_files(spark, args.csv, _build_topic(args), args.rejects, args.limit)


def stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish transaction CSV files, ingest and aggregate the topic, and reconcile all records."""
    file_stream.stream_files(
        spark, args.csv, _build_topic(args), args.output, args.checkpoint
    )


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream valid transactions from a topic to the console or to Parquet."""
    if (args.sink == "console") != (args.output is None):
        raise ValueError("Give --output with the Parquet sink, and only with that.")
    query = ingest.start_ingest(
        spark, _build_topic(args), _build_stream_config(args), args.output
    )
    await_termination(query, timeout=args.stop_after)


def run_status_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream running totals per status to the console or, with --output, to a table."""
    config = _build_stream_config(args)
    query = totals.start_status_totals(
        spark, _build_topic(args), config, args.mode, args.output
    )
    await_termination(query, timeout=args.stop_after)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the named streaming query on a topic."""
    arguments = {
        "topic": _build_topic(args),
        "config": _build_stream_config(args),
        "output": args.output,
    }
    if (args.name in STREAMS_WITH_CUSTOMERS) != bool(args.customers):
        raise ValueError(
            f"Give --customers with {list(STREAMS_WITH_CUSTOMERS)}, and only there."
        )
    if args.customers:
        require_input(spark, args.customers)
        arguments["customers"] = read_parquet(spark, args.customers, CUSTOMER)
    query = (STREAMS | STREAMS_WITH_CUSTOMERS)[args.name](spark, **arguments)
    await_termination(query, timeout=args.stop_after)


def run_load_test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Benchmark key skew, skew mitigations, join strategies and reuse on synthetic payments."""
    generated = synthetic.synthetic_payments(
        spark, args.rows, args.customers, args.hot_share
    )
    payments = generated.drop("customer_id").withColumnRenamed(
        "skewed_customer_id", "customer_id"
    )
    customers = synthetic.synthetic_customers(spark, args.customers).select(
        *CUSTOMER_KEYS
    )
    for report in (
        load_test.skew_load_test,
        tuning.compare_costs,
        tuning.control_totals,
    ):
        report(payments, customers).show(truncate=False)


def run_table_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job or report on the tables in a data directory."""
    job = catalog.discover_table_jobs()[args.job]
    arguments = catalog.parse_job_arguments(job, dict(args.set))
    writes_output = "output" in catalog.get_default_params(job)
    if writes_output:
        arguments["output"] = args.output
    result = job(spark, args.data_dir, **arguments)
    if args.explain:
        result.explain("formatted")
    if args.output and not writes_output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_key_value_argument(
    command: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    command.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_csv_arguments(
    command: argparse.ArgumentParser, can_explain: bool = True
) -> None:
    command.add_argument(
        "--transactions", required=True, help="CSV file, folder or pattern"
    )
    command.add_argument(
        "--customers", required=True, help="CSV file, folder or pattern"
    )
    output_group = command.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--output", help="folder for the outputs")
    if can_explain:
        output_group.add_argument(
            "--explain", action="store_true", help="only print the steps' plans"
        )


def _add_topic_arguments(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka brokers, as host:port,...")
    source_group.add_argument(
        "--topic-folder", help="folder whose subfolders stand in for topics"
    )
    command.add_argument("--topic", default=DEFAULT_TOPIC)
    _add_key_value_argument(
        command, "--option", "an option of the Kafka or file source"
    )


def _add_stream_arguments(
    command: argparse.ArgumentParser, needs_output: bool = False
) -> None:
    _add_topic_arguments(command)
    command.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    command.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"interval or {AVAILABLE_NOW}"
    )
    command.add_argument("--start", choices=START_POSITIONS, default="earliest")
    command.add_argument("--output", required=needs_output, help="folder of the sink")
    command.add_argument(
        "--stop-after", type=float, default=math.inf, metavar="SECONDS"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="clearbook")
    parser.add_argument("--master", help="Spark master, if not left to the launcher")
    _add_key_value_argument(parser, "--conf", "a setting of the Spark session")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("sample", write_sample)
    command.add_argument("--output", required=True)
    command.add_argument("--transactions", type=int, default=1_000)
    command.add_argument("--customers", type=int, default=20)

    command = add_command("etl", run_etl)
    _add_csv_arguments(command)
    command.add_argument(
        "--rules", nargs="+", choices=ALL_RULES, default=STANDARD_RULES
    )

    command = add_command("deliver", deliver)
    _add_csv_arguments(command, can_explain=False)
    command.add_argument(
        "--name", help="what the delivery is known by; it is applied only once"
    )

    _add_csv_arguments(add_command("reconcile-orders", reconcile_orders))

    command = add_command("publish", publish)
    _add_topic_arguments(command)
    command.add_argument("--csv", required=True, help="CSV file, folder or pattern")
    command.add_argument(
        "--rejects", required=True, help="folder for unreadable amounts"
    )
    command.add_argument(
        "--limit", type=int, default=0, help="send only so many; 0 sends all"
    )

    command = add_command("stream-files", stream_files)
    _add_topic_arguments(command)
    command.add_argument("--csv", required=True, help="CSV file, folder or pattern")
    command.add_argument(
        "--checkpoint", required=True, help="folder for the streams' progress"
    )
    command.add_argument("--output", required=True, help="folder of the sinks")

    command = add_command("ingest", run_ingest)
    _add_stream_arguments(command)
    command.add_argument("--sink", choices=("console", "parquet"), default="console")

    command = add_command("status-totals", run_status_totals)
    _add_stream_arguments(command)
    command.add_argument("--mode", choices=totals.OUTPUT_MODES, default="update")

    command = add_command("stream", run_stream)
    command.add_argument("name", choices=[*STREAMS, *STREAMS_WITH_CUSTOMERS])
    _add_stream_arguments(command, needs_output=True)
    command.add_argument("--customers", help="Parquet table of customers")

    command = add_command("load-test", run_load_test)
    command.add_argument("--rows", type=int, default=1_000_000)
    command.add_argument("--customers", type=int, default=synthetic.CUSTOMER_COUNT)
    command.add_argument("--hot-share", type=float, default=synthetic.HOT_KEY_FRACTION)

    command = add_command("run", run_table_job)
    jobs = catalog.discover_table_jobs()
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {catalog.get_job_summary(job)}" for name, job in jobs.items()
    )
    command.add_argument(
        "job", choices=jobs, metavar="job", help="one of those listed below"
    )
    _add_key_value_argument(command, "--set", "a parameter of the job")
    command.add_argument(
        "--data-dir", required=True, help="folder of the Parquet tables"
    )
    command.add_argument(
        "--output", help="folder for what the job writes, or for a report"
    )
    command.add_argument("--rows", type=int, default=20, help="rows to show")
    command.add_argument(
        "--explain", action="store_true", help="print the result's plan"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 for an invalid path, invalid setting or failed check."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clearbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"clearbook-{args.command}", args.master, dict(args.conf)
    )
    try:
        args.run(spark, args)
    except (FileExistsError, FileNotFoundError, ReconciliationError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0
