"""Input tables in a data directory. Each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from clearbook import schemas
from clearbook.sources.csv_files import parse_records, filter_record_lines
from clearbook.sources.filesystem import require_input

TABLES = {
    "raw_transactions": schemas.TRANSACTION,
    "transaction_updates": schemas.TRANSACTION,
    "customer_master": schemas.CUSTOMER,
    "skewed_transactions": schemas.PAYMENT,
    "transaction_csv_lines": schemas.CSV_LINE,
    "customer_csv_lines": schemas.CSV_LINE,
    "topic_messages": schemas.MESSAGE,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    path = table_path(data_dir, table_name)
    require_input(spark, path)
    return spark.read.schema(TABLES[table_name]).parquet(path)


def read_transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the transaction CSV records stored in `transaction_csv_lines`."""
    lines = filter_record_lines(read_table(spark, data_dir, "transaction_csv_lines"))
    return parse_records(lines, schemas.TRANSACTION)


def read_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the customer CSV records stored in `customer_csv_lines`."""
    lines = filter_record_lines(read_table(spark, data_dir, "customer_csv_lines"))
    return parse_records(lines, schemas.CUSTOMER)
