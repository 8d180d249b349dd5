"""Push the daily load query down to the source database so that only branch totals are fetched."""

from __future__ import annotations

from datetime import date, timedelta

from lendmart.functions.periods import distinct_periods
from lendmart.loads.outcomes import Outcome, load_slice
from lendmart.policy import DEFAULT_POLICY, Policy
from lendmart.sources.jdbc import Database
from lendmart.sources.table import SlicedTable

_BRANCH_DIGITS = 9


def sync_day_at_source(
    source: Database, query: str, target: SlicedTable, day: date, prefix: str = ""
) -> Outcome:
    """Overwrite ``day`` in ``target`` with the result of ``query``, which must return the target's columns.

    ``query`` and ``prefix`` (such as a leading ``WITH`` clause) support the placeholders ``{day}`` and
    ``{next_day}`` (yyyy-MM-dd) and ``{period}`` (the month). Nulls or rows from another day fail the load.
    """

    def render_sql(sql: str) -> str:
        for name, value in (
            ("day", day),
            ("next_day", day + timedelta(1)),
            ("period", distinct_periods([day])[0]),
        ):
            sql = sql.replace(f"{{{name}}}", str(value))
        return sql

    return load_slice(
        target,
        day,
        lambda: source.read_query(render_sql(query), target.schema, render_sql(prefix)),
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def build_daily_totals_query(policy: Policy = DEFAULT_POLICY) -> str:
    """Build a Derby SQL query over the declared tables for :func:`sync_day_at_source`.

    The query relies on string comparisons ignoring trailing spaces. Non-numeric branch codes become null.
    """
    branch_expr = 'a."branch_code"'
    for rule in reversed(policy.branch_rules):
        condition = f'a."branch_code" = {_sql_string_literal(rule.code)} AND RTRIM(a."user_id") LIKE {_sql_string_literal("%" + rule.suffix)}'
        branch_expr = f"CASE WHEN {condition} THEN {_sql_string_literal(rule.branch)} ELSE {branch_expr} END"
    padded_branch = f"branch || '{'0' * _BRANCH_DIGITS}'"
    numeric_check = " AND ".join(
        f"SUBSTR({padded_branch}, {i + 1}, 1) BETWEEN '0' AND '9'"
        for i in range(_BRANCH_DIGITS)
    )
    if policy.blocked_users is None:
        user_filter = 'NOT EXISTS (SELECT 1 FROM "blocked_users" x WHERE x."user_id" = u."user_id")'
    else:
        user_filter = (
            " AND ".join(
                f'u."user_id" <> {_sql_string_literal(user)}'
                for user in policy.blocked_users
            )
            or "1 = 1"
        )
    return f"""
        SELECT DATE('{{day}}') AS "business_date", '{{period}}' AS "period", "branch_id",
               SUM(loans) AS "loan_count", COALESCE(SUM(lent), 0) AS "loan_amount"
        FROM (
            SELECT CASE WHEN LENGTH(branch) BETWEEN 1 AND {_BRANCH_DIGITS} AND {numeric_check}
                        THEN CAST(branch AS INTEGER) END AS "branch_id", loans, lent
            FROM (
                SELECT RTRIM({branch_expr}) AS branch, books.loans, books.lent
                FROM (
                    SELECT b."assignment_id", SUM(CAST(1 AS BIGINT)) AS loans,
                           SUM(CAST(l."amount" AS DECIMAL(28, 2))) AS lent
                    FROM "loans" l JOIN "balances" b ON b."granted_at" = l."granted_at"
                         AND b."account_id" = l."account_id" AND b."note_id" = l."note_id"
                    WHERE l."granted_at" >= {{ts '{{day}} 00:00:00'}}
                          AND l."granted_at" < {{ts '{{next_day}} 00:00:00'}}
                          AND l."product_type" <> {_sql_string_literal(policy.excluded_product)} AND b."period" = '{{period}}'
                    GROUP BY b."assignment_id"
                ) books
                JOIN "assignments" a ON a."assignment_id" = books."assignment_id"
                JOIN "users" u ON u."user_id" = a."user_id"
                JOIN "user_groups" g ON g."group_id" = u."group_id"
                WHERE a."status" = {_sql_string_literal(policy.active_status)} AND g."group_name" = {_sql_string_literal(policy.credit_group)}
                      AND {user_filter}
            ) placed
        ) numbered
        GROUP BY "branch_id"
    """
