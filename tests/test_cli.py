"""Tests for the CLI and its settings file."""

from dataclasses import replace
from pathlib import Path

import pytest

from lendmart import Policy
from lendmart.cli import get_query_registry, main
from lendmart.loads.outcomes import Outcome
from lendmart.schemas import ADVISOR_MART, BRANCH_MART
from lendmart.settings import Settings
from tests.support import to_multiset, list_data_files, collect_tuples, write_tables
from tests.worked_example import ADVISOR_ROWS, BRANCH_ROWS, DAILY_ROWS

ROOT = Path(__file__).parents[1]


@pytest.fixture
def settings_file(tmp_path, example_folder) -> Path:
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        period = "202607"
        source.folder = "{example_folder}"
        marts.folder = "{tmp_path}/marts"
        journal.folder = "{tmp_path}/journal"
        """)
    return path


def test_refresh_loads_all_marts_for_the_configured_period(
    spark, settings_file, capsys
):
    assert main(["refresh", str(settings_file), "--day", "2026-07-08"], spark) == 0
    assert "daily_mart 2026-07-08 loaded 4" in capsys.readouterr().out
    marts = Settings.from_file(spark, settings_file).marts
    assert [to_multiset(mart.read()) for mart in marts] == [
        to_multiset(DAILY_ROWS),
        to_multiset(BRANCH_ROWS),
        to_multiset(ADVISOR_ROWS),
    ]


def test_failed_load_is_audited_and_sets_exit_code(spark, settings_file):
    rule = 'policy.branch_rules = [{ code = "01", suffix = "1", branch = "north" }]'
    settings_file.write_text(settings_file.read_text() + rule)
    assert (
        main(
            ["daily", str(settings_file), "--day", "2026-07-08", "--run-id", "noon"],
            spark,
        )
        == 1
    )
    audit_df = Settings.from_file(spark, settings_file).journal.audit.read()
    assert collect_tuples(audit_df.select("run_id", "status")) == [("noon", "failed")]


@pytest.mark.parametrize(
    ("command", "slices"), [("monthly", 2), ("reload-late", 3), ("backfill", 7)]
)
def test_each_load_command_audits_its_slices(spark, settings_file, command, slices):
    assert main([command, str(settings_file)], spark) == 0
    assert (
        Settings.from_file(spark, settings_file).journal.audit.read().count() == slices
    )


def test_copy_month_continues_after_unreadable_view(spark, tmp_path):
    write_tables(tmp_path, {"advisor_mart": ADVISOR_ROWS})
    column_mapping = ", ".join(
        f'{old} = "{new}"' for old, new in zip(ADVISOR_MART.names, BRANCH_MART.names)
    )
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        source.folder = "{tmp_path}"
        marts.folder = "{tmp_path}/marts"
        journal.folder = "{tmp_path}/journal"
        copies = [
            {{ view = "gone", mart = "advisor_mart", mapping = {{ period = "period" }} }},
            {{ view = "advisor_mart", mart = "branch_mart", mapping = {{ {column_mapping} }} }},
        ]
        """)
    assert main(["copy-month", str(path), "--period", "202607"], spark) == 1
    assert to_multiset(
        Settings.from_file(spark, path).marts.branch.read()
    ) == to_multiset(ADVISOR_ROWS)


def test_current_date_uses_configured_time_zone(spark, settings_file, capsys):
    base_config, days = settings_file.read_text(), []
    # These two zones are 25 hours apart, so their dates always differ.
    for zone in ("Pacific/Pago_Pago", "Pacific/Kiritimati"):
        settings_file.write_text(f'time_zone = "{zone}"\n{base_config}')
        assert main(["daily", str(settings_file)], spark) == 0
        days.append(capsys.readouterr().out.split()[1])
    assert days[0] < days[1]
    assert Settings.from_file(spark, settings_file).journal.history.read().count() == 4


def test_trim_journal_compacts_latest_rows_into_one_file(spark, settings_file):
    journal = Settings.from_file(spark, settings_file).journal
    for run_id in "abc":
        journal.record(run_id, [Outcome("daily_mart", "2026-07-08", "loaded")])
    assert main(["trim-journal", str(settings_file), "--keep", "2"], spark) == 0
    assert (
        to_multiset(journal.audit.read(), "run_id") == to_multiset([("b",), ("c",)])
        and len(list_data_files(journal.audit.path)) == 1
    )


def test_incomplete_settings_error_lists_missing_sections(spark):
    with pytest.raises(ValueError, match="marts, journal"):
        Settings.from_mapping(spark, {"source": {}})


def test_query_command_writes_result(spark, example_folder, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "branch_portfolio_view",
            example_folder,
            "--period",
            "202606",
            "--output",
            output,
        ],
        spark,
    )
    assert collect_tuples(
        spark.read.parquet(output).select("period", "opening_portfolio")
    ) == [("202606", 800)]


def test_query_command_rejects_unsupported_date_argument(spark, example_folder):
    with pytest.raises(SystemExit):
        main(
            ["query", "eligible_advisors", example_folder, "--day", "2026-07-08"], spark
        )


def test_every_query_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text()
    for name, query in get_query_registry().items():
        assert query.__doc__ and f"{name}: " in listing and f"`{name}`" in readme


def test_example_settings_load_and_match_default_policy(spark, monkeypatch):
    # Dummy password for the test.
    monkeypatch.setenv("LENDING_PASSWORD", "made-up")
    settings = Settings.from_file(spark, ROOT / "settings.example.toml")
    assert replace(settings.ledger.policy, blocked_users=None) == Policy()
