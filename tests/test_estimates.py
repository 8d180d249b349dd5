"""Tests for approximate aggregations against exact results."""

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendmart import Ledger
from lendmart.plans import estimates, queries, sql
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_borrower_estimates_are_within_five_percent(spark, folder):
    accounts = {}
    detail = run_sql(
        folder, f"SELECT period, branch_id, account_id FROM ({sql.PORTFOLIO_DETAIL})"
    )
    for period, branch, account in detail.fetchall():
        accounts.setdefault((period, branch), []).append(account)

    rows = collect_tuples(queries.approx_active_borrowers(spark, folder))
    assert Counter(row[:2] for row in rows) == Counter(accounts.keys())
    for period, branch, balance_rows, borrowers, borrowers_ytd in rows:
        ytd_accounts = [
            ids
            for (p, b), ids in accounts.items()
            if b == branch and period[:4] <= p <= period
        ]
        assert balance_rows == len(accounts[period, branch])
        for estimate, ids in (
            (borrowers, [accounts[period, branch]]),
            (borrowers_ytd, ytd_accounts),
        ):
            assert estimate == pytest.approx(
                len(set().union(*ids) - {None}), rel=0.05, abs=2
            )


def test_branch_with_only_null_account_ids_has_no_borrowers(example):
    null_accounts_df = example.raw("balances").withColumn(
        "account_id", F.lit(None).cast("string")
    )
    estimates_df = estimates.estimate_active_borrowers(
        example.with_table("balances", null_accounts_df)
    )
    assert set(collect_tuples(estimates_df.select("borrowers", "borrowers_ytd"))) == {
        (0, 0)
    }


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(spark, folder):
    amounts = {}
    detail_sql = f"SELECT period, branch_id, amount FROM ({sql.DISBURSEMENT_DETAIL}) WHERE amount IS NOT NULL"
    for period, branch, amount in run_sql(
        folder, f"{detail_sql} ORDER BY amount"
    ).fetchall():
        amounts.setdefault((period, branch), []).append(amount)

    rows = collect_tuples(queries.approx_loan_size_quantiles(spark, folder))
    assert Counter(row[:2] for row in rows) == Counter(amounts.keys())
    for period, branch, count, *sizes in rows:
        group = amounts[period, branch]
        assert count == len(group) and sizes == sorted(sizes)
        for quantile, size in zip((0.5, 0.9, 0.99), sizes):
            lower_rank = bisect.bisect_left(group, size)
            upper_rank = bisect.bisect_right(group, size)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * count
                and upper_rank >= (quantile - 0.01) * count
            )


def assert_heavy_hitters(rows, counts):
    total = sum(counts.values())
    reported = {assignment: estimate for assignment, estimate, _ in rows}
    assert len(reported) == len(rows) and all(row[2] == total for row in rows)
    assert {
        assignment for assignment, count in counts.items() if count >= 0.001 * total
    } <= set(reported)
    for assignment, estimate in reported.items():
        assert (
            counts[assignment] >= 0.0005 * total >= abs(estimate - counts[assignment])
        )


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    counts = run_sql(
        folder,
        "SELECT assignment_id AS id, count(*) FROM balances WHERE id NOTNULL GROUP BY 1",
    )
    assert_heavy_hitters(
        collect_tuples(queries.approx_heavy_assignments(spark, folder)),
        dict(counts.fetchall()),
    )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    # -1 just meets the frequency threshold at the start, -2 is spread throughout, and -3 falls just short at the end.
    assignment_expr = "CASE WHEN id < 400 THEN -1 WHEN id % 997 = 0 THEN -2 WHEN id > 399800 THEN -3 ELSE id END"
    balances_df = spark.range(0, 400_000, 1, 7).selectExpr(
        f"{assignment_expr} AS assignment_id"
    )
    rows = collect_tuples(
        estimates.find_frequent_assignments(
            Ledger.from_tables(lambda name: balances_df)
        )
    )
    assert {row[0] for row in rows} == {-1, -2}
    assert_heavy_hitters(
        rows, Counter(assignment for (assignment,) in collect_tuples(balances_df))
    )
