"""Job settings: the policy and the locations of the source tables, marts and journal.

See ``settings.example.toml`` for all supported keys.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from lendmart.functions.periods import check_period
from lendmart.loads.at_source import sync_day_at_source
from lendmart.loads.daily import sync_day
from lendmart.loads.journal import MAX_HISTORY_ENTRIES, Journal
from lendmart.loads.monthly import sync_database_month, sync_month
from lendmart.loads.outcomes import Outcome
from lendmart.policy import BranchRule, Policy
from lendmart.session import make_scratch_path
from lendmart.sources.jdbc import Database
from lendmart.sources.ledger import Ledger, TableMapping
from lendmart.sources.marts import Marts
from lendmart.sources.mirror import MIRRORED_TABLES, Mirror
from lendmart.sources.parquet import read_table

ConfigSection = Mapping[str, Any]


@dataclass(frozen=True)
class Settings:
    """Configuration and dependencies for a scheduled run.

    Attributes:
        load_day: Overwrites one day of the daily mart from the ledger or a query pushed down to the source.
        copies: Jobs that load a mart from an existing source view instead of recomputing it.
        period: The month that monthly loads overwrite. ``None`` means the current month.
        time_zone: Time zone used to determine the current date. ``None`` means the system time zone.
        history_entries: Number of run history entries the daily job retains.
        mirrors: Jobs that mirror tables from the source database, keyed by table name.
    """

    ledger: Ledger
    marts: Marts
    journal: Journal
    load_day: Callable[[date], Outcome]
    copies: tuple[Callable[[str], Outcome], ...] = ()
    period: str | None = None
    time_zone: str | None = None
    history_entries: int = MAX_HISTORY_ENTRIES
    mirrors: Mapping[str, Callable[[], int]] = field(default_factory=dict)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Settings:
        """Read settings from a TOML file."""
        with open(path, "rb") as file:
            return cls.from_mapping(spark, tomllib.load(file, parse_float=Decimal))

    @classmethod
    def from_mapping(cls, spark: SparkSession, config: ConfigSection) -> Settings:
        """Build settings from a mapping with the same structure as the TOML file."""
        if missing := [
            name for name in ("source", "marts", "journal") if name not in config
        ]:
            raise ValueError(f"the settings lack these sections: {', '.join(missing)}")
        source = config["source"]
        marts = _build_marts(spark, config["marts"])
        ledger = _build_ledger(
            spark, source, config.get("mirror"), _build_policy(config.get("policy", {}))
        )
        return cls(
            ledger,
            marts,
            Journal(spark, config["journal"]["folder"]),
            _build_daily_loader(spark, source, ledger, marts, config.get("daily", {})),
            tuple(
                _build_copy_job(spark, source, marts, section)
                for section in config.get("copies", ())
            ),
            config.get("period") and check_period(config["period"]),
            config.get("time_zone"),
            config["journal"].get("history_entries", MAX_HISTORY_ENTRIES),
            (
                _build_mirror_jobs(spark, source, config["mirror"])
                if "mirror" in config
                else {}
            ),
        )


def dry_run(
    spark: SparkSession, source_dir: str, *marts_to_seed: str, **overrides: Any
) -> Settings:
    """Build settings that read from ``source_dir`` and write to scratch marts in the shared directory.

    Marts named in ``marts_to_seed`` are seeded with their rows from ``source_dir``; others start empty.
    ``overrides`` replace top-level config keys or sections.
    """
    scratch_dir = make_scratch_path(spark, "dry-run")
    settings = Settings.from_mapping(
        spark,
        {
            "source": {"folder": source_dir},
            "marts": {"folder": scratch_dir},
            "journal": {"folder": f"{scratch_dir}/journal"},
            **overrides,
        },
    )
    for mart in settings.marts:
        if mart.name in marts_to_seed:
            mart.append(read_table(spark, source_dir, mart.name))
    return settings


def _build_policy(section: ConfigSection) -> Policy:
    kwargs = {key: tuple(v) if isinstance(v, list) else v for key, v in section.items()}
    if "branch_rules" in kwargs:
        kwargs["branch_rules"] = tuple(
            BranchRule(**rule) for rule in kwargs["branch_rules"]
        )
    return Policy(**kwargs)


def _build_ledger(
    spark: SparkSession,
    section: ConfigSection,
    mirror: ConfigSection | None,
    policy: Policy,
) -> Ledger:
    if mirror:
        return Mirror(spark, mirror["folder"]).ledger(policy)
    if "folder" in section:
        return Ledger.from_folder(
            spark, section["folder"], policy, section.get("verify", True)
        )
    if "url" in section:
        return Ledger.from_database(
            _database(spark, section), _parse_table_mappings(section), policy
        )
    return Ledger.from_catalog(spark, _parse_table_mappings(section), policy)


def _build_daily_loader(
    spark: SparkSession,
    source: ConfigSection,
    ledger: Ledger,
    marts: Marts,
    section: ConfigSection,
) -> Callable[[date], Outcome]:
    if "query" not in section:
        return partial(sync_day, ledger, marts.daily)
    database = _database(spark, source)
    return partial(
        sync_day_at_source,
        database,
        section["query"],
        marts.daily,
        prefix=section.get("prefix", ""),
    )


def _build_mirror_jobs(
    spark: SparkSession, source: ConfigSection, section: ConfigSection
) -> dict[str, Callable[[], int]]:
    refresh = partial(
        Mirror(spark, section["folder"]).refresh, _database(spark, source)
    )
    mappings = _parse_table_mappings(source)
    return {
        name: partial(refresh, name, mappings.get(name))
        for name in section.get("tables", MIRRORED_TABLES)
    }


def _build_copy_job(
    spark: SparkSession, source: ConfigSection, marts: Marts, section: ConfigSection
) -> Callable[[str], Outcome]:
    view = section["view"]
    mapping = section["mapping"]
    mart = {"branch_mart": marts.branch, "advisor_mart": marts.advisor}[section["mart"]]
    if "folder" in source:
        read_view = partial(spark.read.parquet, f"{source['folder']}/{view}.parquet")
        return partial(sync_month, read_view, mart, mapping=mapping)
    if "url" in source:
        options = {"mapping": mapping, "split_column": section.get("split_column")}
        return partial(
            sync_database_month, _database(spark, source), view, mart, **options
        )
    return partial(sync_month, partial(spark.table, view), mart, mapping=mapping)


def _build_marts(spark: SparkSession, section: ConfigSection) -> Marts:
    if "folder" in section:
        return Marts.in_folder(spark, section["folder"])
    return Marts.in_database(_database(spark, section), _parse_table_mappings(section))


def _database(spark: SparkSession, section: ConfigSection) -> Database:
    """Build a ``Database`` from a config section.

    To keep secrets out of the file, they are read from the environment variables named in ``from_environment``.
    """
    if "url" not in section:
        raise ValueError("these settings need a database, but name no url")
    secrets = {
        key: os.environ[env_var]
        for key, env_var in section.get("from_environment", {}).items()
    }
    limits = {
        key: section[key]
        for key in ("max_connections", "rows_per_connection")
        if key in section
    }
    return Database(
        spark, section["url"], {**section.get("properties", {}), **secrets}, **limits
    )


def _parse_table_mappings(section: ConfigSection) -> dict[str, TableMapping]:
    return {
        name: TableMapping(**table_config)
        for name, table_config in section.get("tables", {}).items()
    }
