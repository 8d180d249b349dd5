"""Schema definitions for the source and reporting tables.

Codes are strings with significant leading zeros, periods are months in ``yyyyMM`` format, and
timestamps are local times without a time zone. Source keys are not assumed to be unique or non-null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
SHARE = DecimalType(2, 2)

# Composite key that identifies a loan.
LOAN_KEY = ["account_id", "granted_at", "note_id"]


def make_schema(*, required: tuple[str, ...] = (), **columns: DataType) -> StructType:
    """Build a schema from ``columns`` in order. ``required`` columns are non-nullable, enforced on load."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + make_schema(**columns).fields)


LOAN_KEY_SCHEMA = make_schema(account_id=TEXT, granted_at=TIMESTAMP_NTZ, note_id=TEXT)
LOANS = extend_schema(
    LOAN_KEY_SCHEMA, amount=MONEY, product_type=TEXT, recorded_at=TIMESTAMP_NTZ
)
BALANCES = extend_schema(
    LOAN_KEY_SCHEMA,
    period=TEXT,
    assignment_id=LONG,
    balance=MONEY,
    days_overdue=INT,
    recorded_at=TIMESTAMP_NTZ,
)
ASSIGNMENTS = make_schema(
    assignment_id=LONG, user_id=TEXT, branch_code=TEXT, status=TEXT
)
USERS = make_schema(user_id=TEXT, group_id=LONG, person_id=TEXT)
USER_GROUPS = make_schema(group_id=LONG, group_name=TEXT)
STAFF = make_schema(person_id=TEXT)
BLOCKED_USERS = make_schema(user_id=TEXT)
BRANCH_TARGETS = make_schema(
    target_id=LONG,
    period=TEXT,
    branch_id=TEXT,
    target_loans=LONG,
    target_amount=MONEY,
    advisor_count=LONG,
    received_at=TIMESTAMP_NTZ,
    remark=TEXT,
)
RUN_LOG = make_schema(line_id=LONG, log_name=TEXT, line=TEXT)
HOLIDAYS = make_schema(holiday_date=DATE, holiday_name=TEXT)

DAILY_MART = make_schema(
    business_date=DATE,
    period=TEXT,
    branch_id=INT,
    loan_count=LONG,
    loan_amount=MONEY_TOTAL,
    required=("business_date", "period", "branch_id", "loan_count", "loan_amount"),
)
BRANCH_MART = make_schema(
    period=TEXT,
    branch_id=TEXT,
    opening_portfolio=MONEY_TOTAL,
    arrears9_target=SHARE,
    arrears31_target=SHARE,
    required=("period", "opening_portfolio"),
)
ADVISOR_MART = make_schema(
    period=TEXT,
    advisor_id=TEXT,
    opening_portfolio=MONEY_TOTAL,
    arrears9_target=SHARE,
    arrears31_target=SHARE,
    required=("period", "advisor_id", "opening_portfolio"),
)

TABLES = {
    "loans": LOANS,
    "balances": BALANCES,
    "assignments": ASSIGNMENTS,
    "users": USERS,
    "user_groups": USER_GROUPS,
    "staff": STAFF,
    "blocked_users": BLOCKED_USERS,
    "branch_targets": BRANCH_TARGETS,
    "run_log": RUN_LOG,
    "loan_feed": LOANS,
    "holidays": HOLIDAYS,
    "daily_mart": DAILY_MART,
    "branch_mart": BRANCH_MART,
    "advisor_mart": ADVISOR_MART,
}
