"""The advisor dimension used by every report: eligible loan advisors and their reporting branches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.branches import parse_branch_number, resolve_reporting_branch
from lendmart.operators.joins import join_dimension, build_lookup_table
from lendmart.sources.ledger import Ledger

# Dimension attributes that balances inherit from their assignment.
ADVISOR_COLUMNS = ("advisor_id", "branch_code", "branch_id", "branch_number")


def _resolve_branch_columns(ledger: Ledger) -> DataFrame:
    branch = resolve_reporting_branch(
        "branch_code", "user_id", ledger.policy.branch_rules
    )
    assignments = ledger.table("assignments").withColumn("branch_id", branch)
    return assignments.withColumn("branch_number", parse_branch_number("branch_id"))


def resolve_assignments(ledger: Ledger) -> DataFrame:
    """Return all assignments with their reporting branch as both a string and a number.

    If the policy needs a user to resolve a pooled branch code and ``user_id`` is null, ``branch_id``
    is null, while ``branch_number`` still reflects the stored code.
    """
    needs_user = F.col("branch_code").isin(list(ledger.policy.codes_needing_user))
    branch = F.when(needs_user & F.col("user_id").isNull(), None).otherwise(
        F.col("branch_id")
    )
    return _resolve_branch_columns(ledger).select(
        "assignment_id",
        "user_id",
        "branch_code",
        branch.alias("branch_id"),
        "branch_number",
    )


def get_active_assignments(ledger: Ledger) -> DataFrame:
    """Return active assignments with the :data:`ADVISOR_COLUMNS`."""
    active = _resolve_branch_columns(ledger).where(
        F.col("status") == ledger.policy.active_status
    )
    return active.withColumnRenamed("user_id", "advisor_id").drop("status")


def get_user_accounts(ledger: Ledger) -> DataFrame:
    """Return all users, with ``user_id`` renamed to ``advisor_id``."""
    return ledger.table("users").withColumnRenamed("user_id", "advisor_id")


def get_credit_groups(ledger: Ledger) -> DataFrame:
    """Return the IDs of the user groups that contain loan advisors."""
    groups = ledger.table("user_groups")
    return groups.where(F.col("group_name") == ledger.policy.credit_group).select(
        "group_id"
    )


def exclude_blocked_users(users: DataFrame, ledger: Ledger) -> DataFrame:
    """Filter out blocked (recovery and test) users and users with a null ID."""
    users_with_id = users.where(F.col("advisor_id").isNotNull())
    if ledger.policy.blocked_users is not None:
        blocked_ids = [user.rstrip(" ") for user in ledger.policy.blocked_users]
        return users_with_id.where(~F.col("advisor_id").isin(blocked_ids))
    blocked_users = ledger.table("blocked_users").withColumnRenamed(
        "user_id", "advisor_id"
    )
    return users_with_id.join(blocked_users, "advisor_id", "left_anti")


def _get_credit_users(ledger: Ledger) -> DataFrame:
    return exclude_blocked_users(get_user_accounts(ledger), ledger).join(
        get_credit_groups(ledger), "group_id"
    )


def eligible_advisors(ledger: Ledger, *, staffed: bool = False) -> DataFrame:
    """Return active assignments of unblocked users in a credit group, one row per join match.

    If ``staffed`` is true, the user must also be in the staff table, as the portfolio reports require.
    """
    users = _get_credit_users(ledger)
    if staffed:
        users = users.join(ledger.table("staff"), "person_id")
    advisors = get_active_assignments(ledger).join(users, "advisor_id")
    return advisors.select("assignment_id", *ADVISOR_COLUMNS, "person_id")


def _compute_user_weights(ledger: Ledger, staffed: bool) -> DataFrame:
    """Return one row per eligible ``advisor_id``, with its user, group and staff match count as ``weight``."""
    users = _get_credit_users(ledger)
    weight_sql = "count(*)"
    if staffed:
        staff_counts = build_lookup_table(
            ledger.table("staff"), ["person_id"], F.expr("count(*) AS listings")
        )
        users = users.join(staff_counts, "person_id")
        weight_sql = "sum(listings)"
    return build_lookup_table(users, ["advisor_id"], F.expr(f"{weight_sql} AS weight"))


def compute_advisor_weights(
    ledger: Ledger, group_cols: Sequence[str], *, staffed: bool = False
) -> DataFrame:
    """Count :func:`eligible_advisors` rows per assignment and ``group_cols``, as ``weight``."""
    joined = get_active_assignments(ledger).join(
        _compute_user_weights(ledger, staffed), "advisor_id"
    )
    return build_lookup_table(
        joined, ["assignment_id", *group_cols], F.expr("sum(weight) AS weight")
    )


def join_assignments(
    facts: DataFrame, advisors: DataFrame, ledger: Ledger, how: str = "inner"
) -> DataFrame:
    """Join loan-level facts to an assignment dimension, using the ledger's balances to detect hot keys."""
    return join_dimension(
        facts,
        advisors,
        ["assignment_id"],
        how,
        key_sample=lambda: ledger.raw("balances"),
    )


def attribute_to_advisors(
    facts: DataFrame,
    ledger: Ledger,
    group_cols: Sequence[str],
    measures: Sequence[str],
    *,
    staffed: bool = False,
) -> DataFrame:
    """Sum the ``measures`` of facts joined to :func:`eligible_advisors`, grouped by ``group_cols``.

    ``group_cols`` may mix fact columns with :data:`ADVISOR_COLUMNS`. Facts are pre-aggregated per
    assignment, so even a heavily skewed assignment contributes only a few rows to the join.
    Pre-aggregation is skipped when grouping by account, where it has no benefit.
    """
    fact_cols = [name for name in group_cols if name not in ADVISOR_COLUMNS]
    advisor_cols = [name for name in group_cols if name in ADVISOR_COLUMNS]
    if "account_id" in fact_cols:
        weights = compute_advisor_weights(ledger, advisor_cols, staffed=staffed)
        joined = join_assignments(
            facts.select("assignment_id", *fact_cols, *measures), weights, ledger
        )
    else:
        totals = build_lookup_table(
            facts,
            ["assignment_id", *fact_cols],
            *[F.expr(f"sum({name}) AS {name}") for name in measures],
        )
        if fact_cols:
            joined = totals.join(
                compute_advisor_weights(ledger, advisor_cols, staffed=staffed),
                "assignment_id",
            )
        else:
            # With one row per assignment the join cannot be many-to-many, so assignments need no pre-aggregation.
            active_totals = totals.join(get_active_assignments(ledger), "assignment_id")
            joined = active_totals.join(
                _compute_user_weights(ledger, staffed), "advisor_id"
            )
    return joined.groupBy(*group_cols).agg(
        *[F.expr(f"sum({name} * weight) AS {name}") for name in measures]
    )
