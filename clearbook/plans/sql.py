"""DuckDB SQL fragments shared by the jobs' `_SQL` queries."""

VALID = "(trim(customer_id, ' ') <> '' AND amount > 0)"
MISSING_CUSTOMER = "(coalesce(trim(customer_id, ' '), '') = '')"
INVALID_AMOUNT = "coalesce(amount <= 0, true)"
ERROR_REASON = f"""nullif(concat_ws(';',
    CASE WHEN {MISSING_CUSTOMER} THEN 'MISSING_CUSTOMER_ID' END,
    CASE WHEN {INVALID_AMOUNT} THEN 'INVALID_AMOUNT' END), '')"""

FIELDS = "transaction_id, customer_id, amount, status, transaction_time, updated_at, order_date"
LINEAGE = "kafka_topic, kafka_partition, kafka_offset, kafka_timestamp"
NEWEST_FIRST = """updated_at DESC NULLS LAST, customer_id DESC, amount DESC, status DESC NULLS LAST,
    transaction_time DESC NULLS LAST, order_date DESC NULLS LAST"""

# Sum in cents to keep totals of two-decimal amounts exact.
CENTS = "sum(round(amount * 100, 4))"
TOTAL = f"({CENTS} / 100)"
ACTIVITY = f"""count(transaction_id) AS total_transactions, {TOTAL} AS total_amount,
    count(*) FILTER (status = 'SUCCESS') AS success_count"""


def rank_versions(relation: str) -> str:
    """Build a subquery that ranks each transaction's valid rows as `newness`, latest first."""
    return f"""(SELECT {FIELDS},
        row_number() OVER (PARTITION BY transaction_id ORDER BY {NEWEST_FIRST}) AS newness
        FROM {relation} WHERE {VALID})"""


def current(relation: str) -> str:
    """Build a subquery that selects the current version of each transaction in `relation`."""
    return f"(SELECT {FIELDS} FROM {rank_versions(relation)} WHERE newness = 1)"


def utc_date(timestamp: str) -> str:
    """Build an expression that extracts the UTC date from a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def amount(expr: str) -> str:
    """Build an expression that parses a string as a double, yielding null if it is not numeric."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST({expr} AS DOUBLE) END"""


def _parse_timestamp(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN TRY_CAST({expr} || '+00' AS TIMESTAMPTZ) END"""


def split_lines(relation: str) -> str:
    """Build a subquery that splits CSV lines into a field list `f`, skipping headers and blanks."""
    return f"""(SELECT file_name, line_no, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
        FROM {relation} WHERE line_no <> 1 AND trim(line_text, ' ') <> '')"""


CURRENT = current("raw_transactions")
CURRENT_AFTER_UPDATES = current(
    "(FROM raw_transactions UNION ALL FROM transaction_updates)"
)

TRANSACTION_RECORDS = f"""(SELECT file_name,
    nullif(f[1], '') AS transaction_id, nullif(f[2], '') AS customer_id,
    {amount("f[3]")} AS amount, nullif(f[4], '') AS status,
    {_parse_timestamp("f[5]")} AS transaction_time, {_parse_timestamp("f[6]")} AS updated_at,
    nullif(f[7], '') AS order_date,
    len(f) <> 7 OR (f[3] <> '' AND amount IS NULL) OR (f[5] <> '' AND transaction_time IS NULL)
        OR (f[6] <> '' AND updated_at IS NULL) AS is_malformed
    FROM {split_lines("transaction_csv_lines")})"""

CUSTOMER_RECORDS = f"""(SELECT file_name, line_no,
    nullif(f[1], '') AS customer_id, nullif(f[2], '') AS customer_name,
    nullif(f[3], '') AS province, {_parse_timestamp("f[4]")} AS created_at
    FROM {split_lines("customer_csv_lines")})"""

LAST_CUSTOMER_RECORDS = f"""(SELECT customer_id, customer_name, province, created_at
    FROM {CUSTOMER_RECORDS} WHERE NOT {MISSING_CUSTOMER}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1)"""

MESSAGES = f"""(SELECT decode(msg_key) AS kafka_key, raw_value, msg_topic AS kafka_topic,
    msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_timestamp AS kafka_timestamp,
    (j ->> '$.transaction_id') AS transaction_id, (j ->> '$.customer_id') AS customer_id,
    CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(j ->> '$.amount' AS DOUBLE) END AS amount,
    (j ->> '$.status') AS status, {_parse_timestamp("(j ->> '$.transaction_time')")} AS transaction_time,
    {_parse_timestamp("(j ->> '$.updated_at')")} AS updated_at, (j ->> '$.order_date') AS order_date
    FROM (SELECT *, decode(msg_value) AS raw_value,
        CASE WHEN json_valid(raw_value) THEN raw_value END AS j FROM topic_messages))"""
