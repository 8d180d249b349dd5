"""Mapping of stored branch codes to advisors' reporting branches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.operators.columns import quoted, text_literal
from lendmart.policy import BranchRule


def resolve_reporting_branch(
    code_col: str, user_col: str, rules: Sequence[BranchRule]
) -> Column:
    """Return the first matching rule's branch, falling back to the stored code. Expects trimmed columns."""
    stored_code = quoted(code_col)
    user_id = quoted(user_col)
    cases = [
        f"if({stored_code} = {pool_code} AND endswith({user_id}, {suffix}), {branch}, NULL)"
        for pool_code, suffix, branch in (map(text_literal, rule) for rule in rules)
    ]
    return F.expr(f"coalesce({', '.join([*cases, stored_code])})")


def parse_branch_number(branch_col: str) -> Column:
    """Parse the branch code as an integer, returning null unless it is 1 to 9 ASCII digits."""
    return F.expr(
        rf"if({quoted(branch_col)} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({quoted(branch_col)} AS INT), NULL)"
    )


def is_branch_code(branch_col: str) -> Column:
    """Check whether the branch code matches the official format of two ASCII digits."""
    return F.col(branch_col).rlike(r"\A[0-9]{2}\z")
