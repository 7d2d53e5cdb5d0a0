"""Tests for column expressions: amounts, timestamps, blank strings and validation rules."""

import math
import random
from datetime import date
from decimal import Decimal

import pytest

from clearbook.functions import money, times
from clearbook.functions.rules import ALL_RULES
from clearbook.functions.text import blank_to_null, is_one_of
from clearbook.operators.validation import flag_rows, invalid_rows, valid_rows
from tests.support import (
    assert_same_rows,
    make_df,
    make_transaction,
    collect_rows,
    make_transactions_df,
    utc,
)


def applied(spark, column, data_type, values):
    """Evaluate `column` with `values` as input column `x` and return an input-to-result dict."""
    return dict(
        collect_rows(make_df(spark, f"x {data_type}", zip(values)).select("x", column))
    )


def test_parse_amount_accepts_only_decimal_numbers(spark):
    valid_cases = {
        "5": 5.0,
        "-0.25": -0.25,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "2e-2": 0.02,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "N/A",
        "1,250.00",
        "1d",
        "5f",
        "0x1p3",
        "1e",
        "5\n",
        "NaN",
        "٣",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert applied(spark, money.parse_amount("x"), "string", expected) == expected


def test_parse_timestamp_accepts_only_valid_timestamps_and_returns_utc(spark):
    expected = {
        "2025-05-01 10:20:30": utc("2025-05-01 10:20:30"),
        "2024-02-29T23:59:59": utc("2024-02-29 23:59:59"),
        "2025-05-01T10:20:30.5+07:00": utc("2025-05-01 03:20:30.5"),
        "2025-04-31 10:15:00": None,
        "2025-05-01 24:00:00": None,
        "2025-05-01": None,
        "2025-5-1 10:20:30": None,
        "27/05/2025 08:40": None,
        "now": None,
        None: None,
    }
    assert applied(spark, times.parse_timestamp("x"), "string", expected) == expected


def test_dates_and_hours_are_utc_before_and_after_epoch(spark):
    timestamps = [
        utc("1969-12-31 23:59:59.5"),
        utc("1970-01-01"),
        utc("2025-05-22 23:59:59.999"),
    ]
    dates = applied(spark, times.utc_date("x"), "timestamp", timestamps)
    assert list(dates.values()) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2025, 5, 22),
    ]
    assert list(
        applied(spark, times.utc_hour("x"), "timestamp", timestamps).values()
    ) == [23, 0, 23]


def test_blank_to_null_converts_only_empty_or_all_space_strings(spark):
    expected = {
        None: None,
        "": None,
        "   ": None,
        "\t": "\t",
        " C1 ": " C1 ",
        "\xa0": "\xa0",
    }
    assert applied(spark, blank_to_null("x"), "string", expected) == expected


@pytest.mark.parametrize("listed", [[], ["a"], [None], ["a", None]])
def test_is_one_of_is_null_safe(spark, listed):
    expected = {value: value in listed for value in ("a", "b", None)}
    assert applied(spark, is_one_of("x", listed), "string", expected) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_of_whole_cents_is_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(10**11)) / 100 for _ in range(5_000)]
    df = make_df(spark, "amount double", zip(map(float, amounts))).repartition(
        partitions
    )
    assert df.agg(money.total()).first()[0] == float(sum(amounts))


def test_total_handles_sub_cent_large_non_finite_and_null_amounts(spark):
    groups = {
        "fine": ([0.001, 0.0025], 0.0035),
        "huge": ([1e300, 1.0], 1e300),
        "infinite": ([math.inf, 1.0], math.inf),
        "not a number": ([math.nan, 1.0], math.nan),
        "with null": ([None, 2.5], 2.5),
        "only null": ([None], None),
    }
    rows = [
        (name, amount) for name, (amounts, _) in groups.items() for amount in amounts
    ]
    totals_df = (
        make_df(spark, "name string, amount double", rows)
        .groupBy("name")
        .agg(money.total())
    )
    assert_same_rows(totals_df, [(name, total) for name, (_, total) in groups.items()])


def test_mean_rounds_half_up_to_cents(spark):
    df = make_df(spark, "amount double", [(1.00,), (1.01,)])
    assert df.agg(money.round_to_cents(money.mean())).first()[0] == 1.01


def test_every_row_is_valid_or_has_error_reasons(spark):
    reasons = {
        make_transaction("fine"): None,
        make_transaction("tab", "\t"): None,
        make_transaction("nan", amount=math.nan): None,
        make_transaction("spaces", "  "): "MISSING_CUSTOMER_ID",
        make_transaction("zero", amount=-0.0): "INVALID_AMOUNT",
        make_transaction("both", None, None): "MISSING_CUSTOMER_ID;INVALID_AMOUNT",
    }
    df = make_transactions_df(spark, *reasons)
    assert_same_rows(
        flag_rows(df), [(*row, reason, not reason) for row, reason in reasons.items()]
    )
    assert_same_rows(
        valid_rows(df), [row for row, reason in reasons.items() if not reason]
    )
    assert_same_rows(
        invalid_rows(df), [(*row, reason) for row, reason in reasons.items() if reason]
    )


def test_strict_validation_rules_are_opt_in(spark):
    df = make_transactions_df(
        spark, make_transaction(" ", "C1", math.inf, "ok", None, "2025-05-02")
    )
    assert invalid_rows(df).isEmpty()
    assert invalid_rows(df, ALL_RULES).first().error_reason.split(";") == list(
        ALL_RULES[2:]
    )
    with pytest.raises(ValueError, match="NO_SUCH_RULE"):
        valid_rows(df, ["NO_SUCH_RULE"])
