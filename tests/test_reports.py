"""Tests for the three core reports: results on the worked example and cross-report reconciliation."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendmart import BranchRule, Ledger, Policy
from lendmart.plans import queries, sql
from lendmart.plans.disbursements import daily_disbursements
from lendmart.plans.portfolio import (
    advisor_portfolio,
    branch_portfolio,
    create_branch_view,
    portfolio_movement,
)
from lendmart.quality.coverage import disbursement_exclusions, portfolio_bridge
from lendmart.sources.ledger import TableMapping
from tests.support import assert_matches_sql, to_multiset, collect_tuples
from tests.worked_example import BRANCH_ROWS, DAILY_ROWS, DAY, PERIOD, PORTFOLIO, TABLES


def test_daily_disbursements(example):
    assert to_multiset(daily_disbursements(example, [DAY])) == to_multiset(DAILY_ROWS)


def test_branch_portfolio(example):
    assert to_multiset(branch_portfolio(example.in_periods([PERIOD]))) == to_multiset(
        BRANCH_ROWS
    )


def test_advisor_portfolio(example):
    portfolio_df = advisor_portfolio(example.in_periods([PERIOD]))
    assert to_multiset(
        portfolio_df, "advisor_id", "branch_id", "opening_portfolio"
    ) == to_multiset(PORTFOLIO)


def test_every_excluded_loan_has_an_exclusion_reason(example):
    assert dict(
        collect_tuples(disbursement_exclusions(example).select("note_id", "reason"))
    ) == {
        "4": "product",
        "6": "product",
        "9": "not_credit_group",
        "10": "blocked",
        "11": "no_active_assignment",
        "12": "no_balance",
    }


def test_branch_view_can_be_queried_by_name_and_replaced(spark, example):
    for period, expected_total in ((PERIOD, 3050), ("202606", 800)):
        create_branch_view(example, period, "month_view")
        assert collect_tuples(
            spark.sql("SELECT sum(opening_portfolio) FROM month_view")
        ) == [(expected_total,)]


def test_reports_apply_custom_policy(example):
    policy = Policy(
        branch_rules=(BranchRule("02", "5", "77"),),
        excluded_product="10",
        blocked_users=("UA10 ", "UD19"),
        arrears9_target=Decimal("0.25"),
    )
    ledger = replace(example, policy=policy).in_periods([PERIOD])
    portfolio = to_multiset(
        branch_portfolio(ledger), "branch_id", "opening_portfolio", "cpp_target"
    )
    expected_balances = {"98": 1250, "03": 300, "02": 300, "77": 900}
    assert portfolio == to_multiset(
        [
            (branch, balance, Decimal("0.25"))
            for branch, balance in expected_balances.items()
        ]
    )
    assert collect_tuples(daily_disbursements(ledger, [DAY])) == [
        (DAY, PERIOD, 3, 1, 300)
    ]


def test_reports_ignore_trailing_spaces_in_string_columns(example):
    def read_padded_table(name):
        df = example.raw(name)
        return df.withColumns(
            {c: F.concat(c, F.lit("  ")) for c, dtype in df.dtypes if dtype == "string"}
        )

    assert to_multiset(
        daily_disbursements(Ledger.from_tables(read_padded_table), [DAY])
    ) == to_multiset(DAILY_ROWS)
    assert to_multiset(
        branch_portfolio(Ledger.from_tables(read_padded_table).in_periods([PERIOD]))
    ) == to_multiset(BRANCH_ROWS)


def test_catalog_source_supports_mapped_names_and_column_subsets(spark, example):
    for name in TABLES:
        example.raw(name).createOrReplaceTempView(name)
    balances_df = example.raw("balances").drop("days_overdue", "recorded_at")
    column_mapping = {
        name: f"c{index}" for index, name in enumerate(balances_df.columns)
    }
    balances_df.toDF(*column_mapping.values()).createOrReplaceTempView("snapshots")
    ledger = Ledger.from_catalog(
        spark, {"balances": TableMapping("snapshots", column_mapping)}
    )
    assert to_multiset(daily_disbursements(ledger, [DAY])) == to_multiset(DAILY_ROWS)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.daily_disbursements, sql.DAILY_DISBURSEMENTS),
        (queries.branch_portfolio_view, sql.BRANCH_PORTFOLIO),
        (queries.advisor_portfolio_view, sql.ADVISOR_PORTFOLIO),
    ],
    ids=["daily", "branch", "advisor"],
)
def test_core_reports_match_reference_sql_on_sample_data(
    spark, sample_folder, query, statement
):
    assert_matches_sql(query(spark, sample_folder), sample_folder, statement)


def test_advisor_portfolio_rolls_up_to_branch_portfolio(spark, sample_folder):
    ledger = Ledger.from_folder(spark, sample_folder)
    assert to_multiset(
        branch_portfolio(ledger, advisor_portfolio(ledger))
    ) == to_multiset(branch_portfolio(ledger))


def test_portfolio_bridge_and_movement_reconcile(spark, sample_folder):
    ledger = Ledger.from_folder(spark, sample_folder)
    bridge_check = (
        "reported = raw_total - not_positive - no_advisor - no_staff + multiplied"
    )
    movement_check = (
        "closing = opening + entered + moved_in - moved_out - exited + net_change"
    )
    assert set(collect_tuples(portfolio_bridge(ledger).selectExpr(bridge_check))) == {
        (True,)
    }
    assert set(
        collect_tuples(portfolio_movement(ledger).selectExpr(movement_check))
    ) == {(True,)}
