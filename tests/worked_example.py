"""Thirteen synthetic loans, each covering one business rule, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

DAY = date(2026, 7, 8)
PERIOD = "202607"

# Fields: note_id, granted_at, amount, product, July assignment_id, July balance
_LOANS = [
    (
        "1",
        "2026-07-08 00:00:00",
        "1000.00",
        "10",
        1,
        "1000.00",
    ),  # first second of the day
    (
        "2",
        "2026-07-08 23:59:59",
        "500.50",
        "10",
        1,
        "0.00",
    ),  # last second of the day; zero balance
    ("3", "2026-07-07 23:59:59", "700.00", "10", 2, "650.00"),  # previous day
    ("4", "2026-07-08 09:00:00", "300.00", "52", 3, "300.00"),  # excluded product
    ("5", "2026-07-08 09:00:00", None, "10", 4, "-5.00"),  # null amount; overpaid
    ("6", "2026-07-08 10:00:00", "200.00", None, 5, "200.00"),  # null product
    ("7", "2026-07-08 10:00:00", "400.00", "10", 6, "400.00"),
    ("8", "2026-07-08 11:00:00", "150.00", "10", 7, "150.00"),
    ("9", "2026-07-08 11:00:00", "900.00", "10", 8, "900.00"),
    ("10", "2026-07-08 11:00:00", "900.00", "10", 9, "900.00"),
    ("11", "2026-07-08 11:00:00", "900.00", "10", 10, "900.00"),
    ("12", "2026-07-08 12:00:00", "900.00", "10", None, None),  # no balance row yet
    (
        "13",
        "2026-06-15 12:00:00",
        "800.00",
        "10",
        2,
        "600.00",
    ),  # also has a June balance
]


def _make_loan_key(note_id, granted_at):
    return f"AC{note_id}", datetime.fromisoformat(granted_at), note_id


TABLES = {
    "user_groups": [(1, "CREDITOS"), (2, "OTHER")],
    "blocked_users": [("UX5",)],
    "users": [
        ("UA10", 1, "PER1"),
        ("UB16", 1, "PER2"),
        ("UC8", 1, "PER3"),
        ("UD19", 1, "PER4"),
        ("UE1", 1, "PER5"),
        ("UF7", 1, "PER6"),
        ("UG2", 2, "PER7"),
        ("UX5", 1, "PER8"),
    ],
    "staff": [(f"PER{number}",) for number in (1, 2, 3, 4, 6, 6, 7, 8)],
    "assignments": [
        (1, "UA10  ", "98", "A"),  # trailing whitespace; maps to branch 10
        (2, "UB16", "98", "A"),  # maps to branch 06
        (3, "UB16", "03", "A"),  # the same advisor in a second branch
        (4, "UC8", "98", "A"),  # no branch mapping rule matches
        (5, "UD19", "01", "A"),  # maps to branch 09
        (6, "UE1", "01", "A"),  # missing from the staff table
        (
            7,
            "UF7",
            "02",
            "A",
        ),  # duplicated in the staff table; the ID suffix is ignored for branch 02
        (8, "UG2", "02", "A"),  # wrong user group
        (9, "UX5", "02", "A"),  # blocked
        (10, "UA10", "04", "I"),  # inactive
    ],
    "loans": [
        (
            *_make_loan_key(note_id, granted_at),
            amount and Decimal(amount),
            product,
            datetime.fromisoformat(granted_at),
        )
        for note_id, granted_at, amount, product, _, _ in _LOANS
    ],
    "balances": [
        (
            *_make_loan_key(note_id, granted_at),
            PERIOD,
            assignment_id,
            Decimal(balance),
            0,
            datetime.fromisoformat(granted_at),
        )
        for note_id, granted_at, _, _, assignment_id, balance in _LOANS
        if assignment_id
    ]
    + [
        (
            *_make_loan_key("13", "2026-06-15 12:00:00"),
            "202606",
            2,
            Decimal(800),
            0,
            datetime(2026, 6, 15, 12),
        )
    ],
}

TARGETS = (Decimal("0.10"), Decimal("0.02"))
DAILY_ROWS = [
    (DAY, PERIOD, 1, 1, Decimal("400.00")),
    (DAY, PERIOD, 2, 1, Decimal("150.00")),
    (DAY, PERIOD, 10, 2, Decimal("1500.50")),
    (DAY, PERIOD, 98, 1, Decimal("0.00")),
]
PORTFOLIO = [
    ("UA10", "10", Decimal(1000)),
    ("UB16", "03", Decimal(300)),
    ("UB16", "06", Decimal(1250)),
    ("UD19", "09", Decimal(200)),
    ("UF7", "02", Decimal(300)),
]
BRANCH_ROWS = [(PERIOD, branch, balance, *TARGETS) for _, branch, balance in PORTFOLIO]
ADVISOR_ROWS = [
    (PERIOD, advisor, balance, *TARGETS) for advisor, _, balance in PORTFOLIO
]
