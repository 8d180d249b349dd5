"""Tests for column expression helpers."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendmart.functions import periods
from lendmart.functions.arrears import severity, state_name
from lendmart.functions.branches import parse_branch_number, resolve_reporting_branch
from lendmart.functions.money import safe_divide, total
from lendmart.policy import POOLED_BRANCHES, BranchRule
from lendmart.schemas import INT, TIMESTAMP_NTZ, MONEY, TEXT, make_schema
from tests.support import make_df, collect_tuples


def test_branch_rules(spark):
    expected = {
        ("98", "U10"): "10",
        ("98", "U11"): "11",
        ("98", "U12"): "12",
        ("98", "U13"): "13",
        ("98", "U16"): "06",
        ("98", "7"): "07",
        ("98", "U9"): "98",
        ("98", "U7\t"): "98",
        ("98", None): "98",
        ("01", "U19"): "09",
        ("01", "U10"): "01",
        ("1", "U9"): "1",
        ("S/N", "U6"): "S/N",
        (None, "U6"): None,
    }
    df = make_df(spark, make_schema(code=TEXT, user=TEXT), list(expected))
    resolved_df = df.withColumn(
        "branch", resolve_reporting_branch("code", "user", POOLED_BRANCHES)
    )
    assert {
        (code, user): branch for code, user, branch in collect_tuples(resolved_df)
    } == expected


def test_first_matching_rule_wins(spark):
    rules = [BranchRule("50", "1", "short"), BranchRule("50", "11", "long")]
    df = make_df(spark, make_schema(code=TEXT, user=TEXT), [("50", "U11")])
    branch_cols = [
        resolve_reporting_branch("code", "user", ordered_rules)
        for ordered_rules in (rules, rules[::-1], [])
    ]
    assert collect_tuples(df.select(branch_cols)) == [("short", "long", "50")]


def test_parse_branch_number_accepts_only_ascii_digits(spark):
    expected = {"06": 6, "3": 3, "999999999": 999999999}
    expected |= dict.fromkeys(
        ["", " 3", "+3", "3\n", "3.0", "３", "0A", "1234567890", None]
    )
    df = make_df(spark, make_schema(branch=TEXT), [(branch,) for branch in expected])
    assert (
        dict(collect_tuples(df.withColumn("number", parse_branch_number("branch"))))
        == expected
    )


def test_period_conversions_match_between_python_and_spark(spark):
    days = [
        date(year, month, 28) for year in (999, 2024, 2025) for month in range(1, 13)
    ]
    df = (
        make_df(spark, make_schema(day=TEXT), [(day.isoformat(),) for day in days])
        .withColumn("day", F.col("day").cast("date"))
        .withColumn("period", periods.to_period("day"))
        .withColumn("month", periods.period_to_month("period"))
        .select(
            "*",
            periods.to_month_number("day"),
            periods.month_to_period("month"),
            periods.is_valid_period("period"),
        )
    )
    for (
        day,
        period,
        month,
        month_from_day,
        round_trip_period,
        is_valid,
    ) in collect_tuples(df):
        assert [period] == [round_trip_period] == periods.distinct_periods(
            [day]
        ) and is_valid
        assert month == month_from_day == periods.month_number(period)
        assert periods.period_start(period) == day.replace(day=1)


@pytest.mark.parametrize(
    "period", ["202613", "202600", "2026-7", "202607 ", "202607\n", "２０２６０７", ""]
)
def test_check_period_rejects_malformed_periods(period):
    with pytest.raises(ValueError):
        periods.check_period(period)


def test_local_times_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 7000)
    df = make_df(spark, make_schema(at=TIMESTAMP_NTZ), [(dst_gap_time,)])
    expected_millis = round(
        (dst_gap_time - datetime(1970, 1, 1)).total_seconds() * 1000
    )
    matches_literal = F.col("at") == periods.local_time_literal(dst_gap_time)
    assert collect_tuples(df.select(periods.epoch_millis("at"), matches_literal)) == [
        (expected_millis, True)
    ]


def test_totals_are_exact_and_never_null(spark):
    df = make_df(
        spark,
        make_schema(amount=MONEY),
        [(Decimal("9999999999999999.99"),)] * 3 + [(None,)],
    )
    totals_df = df.agg(
        total("amount").alias("all"), total("amount", F.lit(False)).alias("none")
    )
    assert collect_tuples(totals_df.select("*", safe_divide("all", "none"))) == [
        (Decimal("29999999999999999.97"), 0, None)
    ]


def test_arrears_buckets_start_at_9_and_31_days(spark):
    expected = {
        (1, None): "current",
        (1, 8): "current",
        (1, 9): "late9",
        (1, 30): "late9",
    }
    expected |= {(1, 31): "late31", (0, 99): "closed", (-1, 0): "closed"}
    df = make_df(spark, make_schema(balance=INT, days_overdue=INT), list(expected))
    states_df = df.withColumn("state", severity()).withColumn(
        "state", state_name("state")
    )
    assert {
        (balance, days): state for balance, days, state in collect_tuples(states_df)
    } == expected
