"""Tests for streaming state across micro-batches: running totals, late data and crash recovery."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendmart.schemas import BALANCES, LOANS
from lendmart.streaming.disbursements import DisbursementStream, GoalStream
from lendmart.streaming.feeds import FileFeed
from lendmart.streaming.matching import MatchStream, join_within_window
from lendmart.streaming.portfolio import PortfolioStream
from lendmart.streaming.repeats import DuplicateLoanStream
from lendmart.streaming.sql import LOAN_BALANCE_MATCHES
from tests.support import (
    SourceDataBuilder,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    make_df,
    count_scanned_rows,
    session_settings,
    collect_tuples,
)

JULY = [datetime(2026, 7, day, 9) for day in range(1, 10)]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def loan_feed(spark, tmp_path):
    return FileFeed(spark, str(tmp_path / "loan-feed"), LOANS)


@pytest.fixture
def balance_feed(spark, tmp_path):
    return FileFeed(spark, str(tmp_path / "balance-feed"), BALANCES)


def process_batch(job, feed, rows=()):
    if rows:
        feed.deliver(make_df(feed.spark, feed.schema, rows))
    job.start(feed.stream()).awaitTermination()


def crash_after_writing(job, feed, rows):
    """Write a batch and fail before the checkpoint commit, so the batch is replayed on restart."""
    apply_batch = job.apply_batch

    def apply_and_crash(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise RuntimeError("crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(job, "apply_batch", apply_and_crash)
        process_batch(job, feed, rows)


def test_daily_totals_update_after_each_batch(spark, tmp_path, loan_feed):
    builder = SourceDataBuilder()
    valid_assignment = builder.hire("02")
    invalid_assignment = builder.hire("S/N")
    for assignment_id, granted_at in (
        (valid_assignment, JULY[0]),
        (valid_assignment, JULY[1]),
        (invalid_assignment, JULY[1]),
        (valid_assignment, JULY[0]),
    ):
        builder.lend(assignment_id, granted_at)
    loans = builder.tables["loans"]
    job = DisbursementStream(
        spark, builder.ledger(spark, tmp_path), str(tmp_path / "job")
    )

    def get_daily_loan_counts():
        return dict(
            collect_tuples(
                job.daily.read().selectExpr("day(business_date)", "loan_count")
            )
        )

    process_batch(job, loan_feed, loans[:1])
    assert get_daily_loan_counts() == {1: 1}
    crash_after_writing(job, loan_feed, loans[1:3])
    assert get_daily_loan_counts() == {1: 1, 2: 1}
    process_batch(job, loan_feed, loans[3:])
    assert get_daily_loan_counts() == {1: 2, 2: 1}
    assert collect_tuples(job.quarantine.read().select("note_id", "branch_id")) == [
        ("N2", "S/N")
    ]


def test_loan_with_late_balance_is_counted_when_its_day_is_recomputed(
    spark, tmp_path, loan_feed
):
    builder = SourceDataBuilder()
    assignment_id = builder.hire("02")
    job = DisbursementStream(
        spark, builder.ledger(spark, tmp_path), str(tmp_path / "job")
    )
    builder.lend(assignment_id, JULY[0])
    process_batch(job, loan_feed, builder.tables["loans"])
    assert job.daily.read().isEmpty()

    builder.lend(assignment_id, JULY[0])
    builder.ledger(spark, tmp_path)
    process_batch(job, loan_feed, builder.tables["loans"][1:])
    assert collect_tuples(job.daily.read().select("loan_count")) == [(2,)]


def test_late_arriving_loan_updates_goal_reached_date(spark, tmp_path, loan_feed):
    builder = SourceDataBuilder()
    assignment_id = builder.hire("2")
    builder.set_goal("202607", "02", loans=2)
    for granted_at in (JULY[2], JULY[8], JULY[0]):
        builder.lend(assignment_id, granted_at)
    job = GoalStream(spark, builder.ledger(spark, tmp_path), str(tmp_path / "job"))
    states = []
    for loan in builder.tables["loans"]:
        process_batch(job, loan_feed, [loan])
        states.append(
            collect_tuples(job.reached.read().select("reached_on", "loan_count"))
        )
    assert states == [[], [(date(2026, 7, 9), 2)], [(date(2026, 7, 3), 3)]]


def test_portfolio_includes_duplicates_and_late_data_but_not_replayed_batches(
    spark, tmp_path, balance_feed
):
    builder = SourceDataBuilder()
    assignment_id = builder.hire("02")
    builder.lend(assignment_id, JULY[0], 100)
    builder.lend(assignment_id, datetime(2020, 1, 1), 7, late=timedelta(3000))
    july_balance, late_balance = builder.tables["balances"]
    job = PortfolioStream(spark, builder.ledger(spark, tmp_path), str(tmp_path / "job"))
    crash_after_writing(job, balance_feed, [july_balance])
    assert collect_tuples(
        job.portfolio.read().select("period", "opening_portfolio")
    ) == [("202607", 100)]
    process_batch(job, balance_feed, [july_balance, late_balance])
    assert to_multiset(
        job.portfolio.read(), "period", "opening_portfolio"
    ) == to_multiset([("202607", 200), ("202001", 7)])


def test_duplicate_detection_ignores_replays_but_flags_duplicate_years_later(
    spark, tmp_path, loan_feed
):
    loan = ("A", JULY[0], "N", Decimal(5), "10", JULY[0])
    job = DuplicateLoanStream(spark, str(tmp_path / "job"))
    crash_after_writing(job, loan_feed, [loan])
    process_batch(job, loan_feed)
    assert job.repeats.read().isEmpty()
    process_batch(
        job, loan_feed, [("A ", JULY[0], "N", None, "10", datetime(2030, 1, 1))]
    )
    assert collect_tuples(job.repeats.read()) == [
        ("A", JULY[0], "N", 2, JULY[0], datetime(2030, 1, 1), True)
    ]


def make_loans_df(spark, recorded_at_by_note):
    return make_df(
        spark,
        LOANS,
        [
            ("A", JULY[0], note_id, Decimal(1), "10", ts)
            for note_id, ts in recorded_at_by_note.items()
        ],
    )


def make_balances_df(spark, recorded_at_by_note):
    rows = [
        ("A", JULY[0], note_id, "202607", 7, Decimal(1), 0, ts)
        for note_id, ts in recorded_at_by_note.items()
    ]
    return make_df(spark, BALANCES, rows)


def get_match_statuses(job, now):
    rows = collect_tuples(
        job.matches.read().selectExpr(
            "note_id", "nvl2(assignment_id, 'matched', 'waiting')"
        )
    )
    assert len(dict(rows)) == len(rows)
    return dict(rows) | {
        note_id: "flagged"
        for (note_id,) in collect_tuples(job.overdue(now).select("note_id"))
    }


def test_pending_loan_is_matched_or_flagged_by_later_run(
    spark, tmp_path, loan_feed, balance_feed
):
    def run_matching(loans, balances, now):
        loan_feed.deliver(make_loans_df(spark, loans))
        balance_feed.deliver(make_balances_df(spark, balances))
        job = MatchStream(spark, str(tmp_path / "job"))
        job.catch_up(loan_feed, balance_feed)
        return get_match_statuses(job, now)

    initial_statuses = run_matching(
        dict.fromkeys(["prompt", "in time", "too late"], JULY[0]),
        {"prompt": JULY[0]},
        JULY[0],
    )
    assert initial_statuses == {
        "prompt": "matched",
        "in time": "waiting",
        "too late": "waiting",
    }

    balances = {
        "in time": JULY[1],
        "too late": JULY[1] + timedelta(microseconds=1),
        "last": JULY[5],
    }
    final_statuses = {
        "prompt": "matched",
        "in time": "matched",
        "too late": "flagged",
        "last": "matched",
    }
    assert run_matching({"last": JULY[5]}, balances, JULY[5]) == final_statuses
    assert run_matching({}, {}, JULY[5]) == final_statuses


@pytest.mark.parametrize(("loans", "balances"), [(200, 1), (1, 200), (40, 40)])
def test_skewed_join_key_on_either_side_is_spread_across_partitions(
    spark, loans, balances
):
    def make_skewed_df(hot_row_count, side):
        timestamp_expr = "timestamp_ntz '2026-07-01'"
        key_exprs = [
            "'A' AS account_id",
            f"{timestamp_expr} AS granted_at",
            f"if(id < {hot_row_count}, 'hot', string(id)) AS note_id",
        ]
        return spark.range(0, 600, 1, 2).selectExpr(
            *key_exprs, f"{timestamp_expr} AS {side}_recorded_at", f"id AS {side}"
        )

    shuffle_conf = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
    }
    with session_settings(
        spark, {f"spark.sql.{key}": value for key, value in shuffle_conf.items()}
    ):
        joined_df = join_within_window(
            make_skewed_df(loans, "loan"), make_skewed_df(balances, "balance"), 24
        )
        rows_per_partition = to_multiset(
            joined_df.select("note_id", F.spark_partition_id()).where("note_id = 'hot'")
        ).values()
    assert (
        sum(rows_per_partition) == loans * balances
        and max(rows_per_partition) < sum(rows_per_partition) / 4
    )


def test_match_stream_reads_feeds_once_and_joins_each_stored_side_once(
    spark, tmp_path, loan_feed, balance_feed, monkeypatch
):
    note_ids = list(map(str, range(50)))
    loan_feed.deliver(make_loans_df(spark, dict.fromkeys(note_ids, JULY[0])))
    balance_feed.deliver(make_balances_df(spark, dict.fromkeys(note_ids[:40], JULY[0])))
    job = MatchStream(spark, str(tmp_path / "job"))
    scan_counts = []
    replace_all = job.matches.replace_all

    def count_and_replace(df, *partitions, **options):
        scan_counts.append(count_scanned_rows(df, "arrivals"))
        assert "LeftAnti" not in df._jdf.queryExecution().optimizedPlan().toString()
        replace_all(df, *partitions, **options)

    monkeypatch.setattr(job.matches, "replace_all", count_and_replace)
    query = job.start(loan_feed.stream(), balance_feed.stream())
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 90
    assert scan_counts == [2 * 90]
    assert to_multiset(job.matches.read(), "assignment_id") == {(7,): 40, (None,): 10}


@pytest.mark.parametrize(("loans", "balances"), [(1, 1), (60, 1), (1, 60), (30, 30)])
def test_unmatched_loans_appear_once_regardless_of_skew(
    spark, tmp_path, loan_feed, balance_feed, loans, balances
):
    builder = SourceDataBuilder()
    for _ in range(40):
        builder.lend(7, JULY[0])
    for note_id in ("repeated", None):
        for recorded_at in (JULY[0], JULY[4], None):
            builder.tables["loans"] += [
                ("A", JULY[0], note_id, None, "10", recorded_at)
            ] * loans
        for assignment_id, recorded_at in (
            (7, JULY[1]),
            (None, JULY[0]),
            (8, JULY[8]),
            (9, None),
        ):
            builder.tables["balances"] += [
                ("A ", JULY[0], note_id, "202607", assignment_id, None, 0, recorded_at)
            ] * balances
    ledger = builder.ledger(spark, tmp_path)
    loan_feed.deliver(ledger.raw("loans"))
    balance_feed.deliver(ledger.raw("balances"))
    job = MatchStream(spark, str(tmp_path / "job"))
    job.catch_up(loan_feed, balance_feed)
    assert_matches_sql(
        job.matches.read().drop("grant_date"), str(tmp_path), LOAN_BALANCE_MATCHES
    )


@pytest.mark.parametrize("interval", [None, "100 milliseconds"])
def test_no_loans_are_dropped_regardless_of_file_order_batch_size_or_lateness(
    spark, tmp_path, loan_feed, balance_feed, interval
):
    for loan_day, balance_day in ((9, 1), (5, 5), (1, 9)):
        loan_feed.deliver(make_loans_df(spark, {str(loan_day): JULY[loan_day - 1]}))
        balance_feed.deliver(
            make_balances_df(spark, {str(balance_day): JULY[balance_day - 1]})
        )
    job = MatchStream(spark, str(tmp_path / "job"))
    query = job.start(
        *[
            replace(feed, max_bytes_per_batch=1).stream()
            for feed in (loan_feed, balance_feed)
        ],
        interval,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.lastProgress.batchId >= 2 and get_match_statuses(
        job, JULY[8]
    ) == dict.fromkeys("951", "matched")

    loan_feed.deliver(make_loans_df(spark, {"after its time": JULY[0]}))
    job.catch_up(loan_feed, balance_feed)
    assert get_match_statuses(job, JULY[8]) == dict.fromkeys("951", "matched") | {
        "after its time": "flagged"
    }


@pytest.mark.parametrize("stream", [DisbursementStream, GoalStream])
def test_batch_reads_only_affected_partition_and_compacts_it_to_one_file(
    spark, tmp_path, stream
):
    builder = SourceDataBuilder()
    assignment_id = builder.hire("02")
    builder.set_goal("202607", "02", loans=3)
    for granted_at in (JULY[0], JULY[1], JULY[1]):
        builder.lend(assignment_id, granted_at)
    job = stream(spark, builder.ledger(spark, tmp_path), str(tmp_path / "job"))
    for batch_id, loan in enumerate(builder.tables["loans"]):
        job.apply_batch(make_df(spark, LOANS, [loan]), batch_id)
        # Corrupt the first day's partition so that any later batch that reads it fails.
        (first_day_file,) = list_data_files(
            tmp_path / "job/loans/grant_date=2026-07-01"
        )
        first_day_file.write_bytes(b"not Parquet")
    output_table = job.daily if stream is DisbursementStream else job.reached
    assert collect_tuples(output_table.read().agg(F.sum("loan_count"))) == [(3,)]
    assert len(list_data_files(tmp_path / "job/loans/grant_date=2026-07-02")) == 1


def test_multi_task_batch_writes_one_file_per_small_date_partition(spark, tmp_path):
    timestamp_expr = "timestamp_ntz '2026-07-01' + make_dt_interval(id div 2 % 3)"
    key_exprs = [
        "'A' AS account_id",
        f"{timestamp_expr} AS granted_at",
        "string(id div 2) AS note_id",
    ]
    value_exprs = [
        f"{timestamp_expr} AS recorded_at",
        "id % 2 = 0 AS is_loan",
        "1.00 AS amount",
        "7L AS assignment_id",
    ]
    # Every fifth loan has no matching balance.
    batch_df = (
        spark.range(0, 600, 1, 4)
        .where("id % 10 != 1")
        .selectExpr(*key_exprs, *value_exprs)
    )
    job = MatchStream(spark, str(tmp_path))
    job.apply_batch(batch_df, 0)
    assert to_multiset(job.matches.read(), "assignment_id") == {(7,): 240, (None,): 60}
    assert (
        len(list_data_files(tmp_path / "arrivals"))
        == len(list_data_files(tmp_path / "matches"))
        == 3
    )


def test_stream_with_trigger_interval_stays_active_and_preserves_session_conf(
    spark, tmp_path, loan_feed
):
    loan_df = make_df(spark, LOANS, [("A", JULY[0], "N", Decimal(5), "10", JULY[0])])
    loan_feed.deliver(loan_df)
    job = DuplicateLoanStream(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    query = job.start(loan_feed.stream(), "100 milliseconds")
    try:
        query.processAllAvailable()
        loan_feed.deliver(loan_df)
        query.processAllAvailable()
        assert query.isActive and spark.conf.getAll == original_conf
    finally:
        query.stop()
    assert collect_tuples(job.repeats.read().select("copies", "conflicting")) == [
        (2, False)
    ]
