"""Tests for the physical plan properties that let the jobs scale to very large tables."""

import random
import re
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendmart import Ledger
from lendmart.loads.monthly import ADVISOR_MAPPING, sync_database_month
from lendmart.operators.joins import join_dimension, build_lookup_table, salted_join
from lendmart.operators.ordering import top_n_per_key
from lendmart.plans.disbursements import (
    daily_disbursements,
    disbursement_detail,
    disbursement_subtotals,
    latest_disbursements,
)
from lendmart.plans.estimates import estimate_loan_size_quantiles
from lendmart.plans.loans import loan_assignment_history, loan_month_snapshot
from lendmart.plans.portfolio import (
    branch_portfolio,
    portfolio_detail,
    portfolio_movement,
)
from lendmart.plans.sql import DISBURSEMENT_SUBTOTALS, LOAN_ASSIGNMENT_HISTORY
from lendmart.quality.coverage import disbursement_exclusions, late_disbursements
from lendmart.quality.keys import snapshot_gaps
from lendmart.risk.networks import handover_networks
from lendmart.risk.transitions import loan_states
from lendmart.schemas import ADVISOR_MART
from lendmart.session import get_shared_dir
from lendmart.sources.jdbc import Database
from tests.support import (
    SourceDataBuilder,
    assert_matches_sql,
    to_multiset,
    max_operator_output_rows,
    session_settings,
    collect_tuples,
)
from tests.worked_example import DAY, PERIOD


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew threshold to a few kilobytes."""
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        },
    ):
        yield


def get_query_plan(df, capsys, mode="simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = [
        section for section in plan.split("\n\n") if f"/{table}.parquet" in section
    ]
    return scan


def test_daily_disbursements_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    example, capsys
):
    plan = get_query_plan(daily_disbursements(example, [DAY]), capsys, "formatted")
    for table in ("loans", "balances"):
        assert "GreaterThanOrEqual(granted_at,2026-07-08T00:00)" in find_table_scan(
            plan, table
        )
        assert (
            "LessThanOrEqual(granted_at,2026-07-08T23:59:59.999999)"
            in find_table_scan(plan, table)
        )
        assert "recorded_at" not in find_table_scan(plan, table)
    assert "StringStartsWith(period,202607)" in find_table_scan(plan, "balances")
    assert "Python" not in plan


def test_branch_portfolio_pushes_down_filters_and_prunes_columns(example, capsys):
    scan = find_table_scan(
        get_query_plan(
            branch_portfolio(example.in_periods([PERIOD])), capsys, "formatted"
        ),
        "balances",
    )
    assert (
        "StringStartsWith(period,202607)" in scan
        and "GreaterThan(balance,0.00)" in scan
    )
    assert (
        "ReadSchema: struct<period:string,assignment_id:bigint,balance:decimal(18,2)>"
        in scan
    )


def test_period_filter_is_pushed_down_to_jdbc_source(spark, capsys):
    source_db, plans = Database.embedded(spark), []
    source_db.create_table("portfolio", ADVISOR_MART, text_length=20)
    target = SimpleNamespace(name="mart", slice_column="period")
    target.replace_slice = lambda df, value: plans.append(get_query_plan(df, capsys))
    sync_database_month(source_db, "portfolio", target, PERIOD, ADVISOR_MAPPING)
    assert "*EqualTo(period,202607)" in plans[0]


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [(snapshot_gaps, 1), (loan_states, 2), (loan_assignment_history, 2)],
)
def test_loan_history_reports_have_expected_shuffle_count(
    example, capsys, report, shuffles
):
    assert get_query_plan(report(example), capsys).count("Exchange") == shuffles


def build_handover_data(num_loans: int) -> SourceDataBuilder:
    """Generate loans with reassignments, corrections, exact duplicates, missing months and invalid rows."""
    builder = SourceDataBuilder()
    rng = random.Random(0)
    periods = ["202603", "202604", "202604 ", "202607", "202613", None]
    for _ in range(num_loans):
        account_id, granted_at, note_id = builder.lend(1, datetime(2026, 2, 1))
        for _ in range(8):
            loan_key = (
                account_id,
                granted_at,
                rng.choice([note_id, note_id, f"{note_id} ", None]),
            )
            recorded_at = datetime(2026, 8, rng.randint(1, 2))
            row = (
                *loan_key,
                rng.choice(periods),
                rng.choice([1, 2, 3, None]),
                None,
                0,
                recorded_at,
            )
            builder.tables["balances"] += [row] * rng.randint(1, 2)
    return builder


def test_assignment_history_without_skew_uses_one_shuffle_and_one_sort(
    spark, tmp_path, capsys
):
    history_df = loan_assignment_history(
        build_handover_data(200).ledger(spark, tmp_path)
    )
    plan = get_query_plan(history_df, capsys)
    assert [plan.count(operator) for operator in ("Exchange", "Sort ", "FileScan")] == [
        1,
        1,
        1,
    ]
    assert_matches_sql(history_df, str(tmp_path), LOAN_ASSIGNMENT_HISTORY)


def test_skewed_loan_is_deduplicated_by_month_before_first_shuffle(
    spark, tmp_path, capsys
):
    builder = build_handover_data(200)
    builder.tables["balances"] += [
        row for row in builder.tables["balances"] if row[0] == "A0"
    ] * 100
    history_df = loan_assignment_history(builder.ledger(spark, tmp_path))
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(history_df, capsys).rpartition("Exchange")[2],
    )
    assert_matches_sql(history_df, str(tmp_path), LOAN_ASSIGNMENT_HISTORY)


def test_top_n_per_key_applies_partial_group_limit_before_shuffle(example, capsys):
    plan = get_query_plan(
        top_n_per_key(example.raw("run_log"), ["log_name"], ["line_id"], 10), capsys
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_aqe_skew_join_applies_to_lookup_table_but_not_plain_aggregate(
    spark, as_if_large, capsys
):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    cases = {
        True: build_lookup_table(skewed_df, ["key"], F.count("*")),
        False: skewed_df.groupBy("key").count(),
    }
    for expect_skew_join, counts_df in cases.items():
        joined_df = skewed_df.join(counts_df, "key")
        joined_df.collect()
        assert ("skew=true" in get_query_plan(joined_df, capsys)) is expect_skew_join


def test_skewed_loan_key_triggers_aqe_skew_join(
    spark, sample_folder, as_if_large, capsys
):
    ledger = Ledger.from_folder(spark, sample_folder)
    hot_key_df = spark.range(0, 4000, 1, 8).selectExpr(
        "'A'",
        "timestamp_ntz '2026-07-08'",
        "'N'",
        "decimal(hash(id))",
        "'10'",
        "timestamp_ntz '2026-07-08'",
    )
    skewed_ledger = ledger.with_table("loans", ledger.raw("loans").union(hot_key_df))
    for report_df in (
        disbursement_detail(skewed_ledger),
        disbursement_exclusions(skewed_ledger),
        loan_month_snapshot(skewed_ledger, PERIOD),
    ):
        report_df.collect()
        assert "Join(skew=true) [account_id" in get_query_plan(report_df, capsys)


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, payload):
    skewed_df = spark.range(0, 60_000, 1, 64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{payload} AS payload"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(skewed_df, spark.range(60_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 5000


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        salted_join(spark.range(9), spark.range(9).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_broadcasts_only_below_size_threshold(spark, capsys, how):
    fact_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    dimension_df = spark.range(600).selectExpr(
        "nullif(id % 300, 1) AS key", "repeat('x', 100) AS text"
    )
    for max_bytes, expect_broadcast in ((100_000, True), (50_000, False)):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
            joined_df = join_dimension(
                fact_df, dimension_df, ["key"], how, max_bytes=max_bytes
            )
            plan = get_query_plan(joined_df, capsys)
        assert ("Broadcast" in plan, "_salt" in plan) == (
            expect_broadcast,
            not expect_broadcast,
        )
        assert to_multiset(joined_df) == to_multiset(
            fact_df.join(dimension_df, "key", how)
        )


def test_dimension_size_includes_nested_values(spark, capsys):
    dimension_df = spark.range(10).selectExpr(
        "id", "map(1, array_repeat(struct(repeat('x', 100)), 100)) AS nested"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        plans = [
            get_query_plan(
                join_dimension(spark.range(9), dimension_df, ["id"], max_bytes=n),
                capsys,
            )
            for n in (1e5, 2e5)
        ]
    assert ["Broadcast" in plan for plan in plans] == [False, True]


def test_join_with_small_advisor_table_does_not_shuffle_balances(example, capsys):
    assert "hashpartitioning" not in get_query_plan(portfolio_detail(example), capsys)


@pytest.mark.parametrize(
    "report",
    [
        portfolio_detail,
        disbursement_detail,
        disbursement_exclusions,
        late_disbursements,
        portfolio_movement,
    ],
)
def test_reports_salt_assignment_join_when_broadcast_is_disabled(
    spark, sample_folder, capsys, report
):
    ledger = Ledger.from_folder(spark, sample_folder)
    expected = to_multiset(report(ledger))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        report_df = report(ledger)
        assert to_multiset(report_df) == expected
        plan = get_query_plan(report_df, capsys)
    assert "_salt" in plan and "Broadcast" not in plan


def test_duplicate_rows_multiply_counts_without_join_explosion(example):
    num_copies = 3000

    def read_duplicated_table(name):
        df = example.raw(name)
        if name in ("user_groups", "blocked_users"):
            return df
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        ).drop("copy")

    ledger = Ledger.from_tables(read_duplicated_table)
    expected_loan_count = 7 * num_copies**4
    assert collect_tuples(
        daily_disbursements(ledger, [date(2026, 7, 7)]).select("loan_count")
    ) == [(num_copies**4,)]
    assert collect_tuples(late_disbursements(ledger).agg(F.sum("loan_count"))) == [
        (expected_loan_count,)
    ]
    assert collect_tuples(
        disbursement_subtotals(ledger).where("rolled_up = 7").select("loan_count")
    ) == [(expected_loan_count,)]
    june_df = branch_portfolio(ledger.in_periods(["202606"]))
    assert collect_tuples(june_df.select("opening_portfolio")) == [
        (800 * num_copies**4,)
    ]
    quantiles_df = estimate_loan_size_quantiles(ledger).where("branch_id = '10'")
    assert collect_tuples(quantiles_df.select("amount_count", "p90")) == [
        (2 * num_copies**4, 1000)
    ]
    assert to_multiset(
        latest_disbursements(ledger).where("scope = 'all'"), "note_id"
    ) == {("2",): 10}
    assert handover_networks(ledger).count() == 4


def test_subtotals_count_distinct_borrowers_exactly_without_expanding_rows(
    spark, tmp_path
):
    builder = SourceDataBuilder()
    rng = random.Random(0)
    num_loans = 2000
    assignment_ids = [builder.hire(branch) for branch in ("02", "03", "3", None)]
    for _ in range(num_loans):
        granted_at = datetime(2026, rng.randint(5, 7), 8)
        builder.lend(
            rng.choice(assignment_ids),
            granted_at,
            rng.randint(1, 900),
            rng.choice(["10", "20", "30"]),
        )
    # Skew the data so accounts have from one loan to hundreds, across months, branches and products.
    account_ids = [f"A{int(1000 * rng.random() ** 4)}" for _ in range(num_loans)]
    for name in ("loans", "balances"):
        builder.tables[name] = [
            (account_id, *row[1:])
            for account_id, row in zip(account_ids, builder.tables[name], strict=True)
        ]
    ledger = builder.ledger(spark, tmp_path)
    assert_matches_sql(
        disbursement_subtotals(ledger), str(tmp_path), DISBURSEMENT_SUBTOTALS
    )
    assert max_operator_output_rows(disbursement_subtotals(ledger)) == num_loans


def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database():
    def make_mock_session(master, checkpoint_dir):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_shared_dir(make_mock_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))
    with pytest.raises(RuntimeError, match="embedded"):
        Database.embedded(make_mock_session("yarn", "hdfs:///shared"))
