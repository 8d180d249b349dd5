"""Business rules for reporting: advisor eligibility, branch mapping and arrears targets."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple


class BranchRule(NamedTuple):
    """Maps advisors with source branch ``code`` and a user ID ending in ``suffix`` to ``branch``."""

    code: str
    suffix: str
    branch: str


# Codes 98 and 01 are each shared by several branches, distinguished by the user ID suffix.
POOLED_BRANCHES = (
    BranchRule("98", "10", "10"),
    BranchRule("98", "11", "11"),
    BranchRule("98", "12", "12"),
    BranchRule("98", "13", "13"),
    BranchRule("98", "6", "06"),
    BranchRule("98", "7", "07"),
    BranchRule("01", "9", "09"),
)


@dataclass(frozen=True)
class Policy:
    """Business rule configuration for all reports.

    Attributes:
        branch_rules: Mapping rules, evaluated in order. The source code is used if none match.
        codes_needing_user: Shared branch codes that resolve to null when the user ID is null.
        active_status: Status value that marks an assignment as active.
        credit_group: Name of the user groups that contain loan advisors.
        excluded_product: Product type excluded from disbursement totals.
        blocked_users: Users excluded from all reports. ``None`` reads the ``blocked_users`` table.
        arrears9_target: Share of the portfolio allowed to be at least 9 days overdue.
        arrears31_target: Share of the portfolio allowed to be at least 31 days overdue.
    """

    branch_rules: tuple[BranchRule, ...] = POOLED_BRANCHES
    codes_needing_user: tuple[str, ...] = ("01",)
    active_status: str = "A"
    credit_group: str = "CREDITOS"
    excluded_product: str = "52"
    blocked_users: tuple[str, ...] | None = None
    arrears9_target: Decimal = Decimal("0.10")
    arrears31_target: Decimal = Decimal("0.02")


DEFAULT_POLICY = Policy()
