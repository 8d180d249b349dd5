"""Small synthetic edge-case tables with frequent nulls, padding, duplicates, ties and malformed values.

Values are sampled from short lists to force collisions. The log lines are intentionally corrupted.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

PERIODS = [
    "202508",
    "202511",
    "202512",
    "202601",
    "202603",
    "202605",
    "202606",
    "202607",
]
BAD_PERIODS = [
    None,
    "",
    "      ",
    "202613",
    "202600",
    "2026-7",
    " 202607",
    "202607\n",
    "２０２６０７",
    "a/b=%",
]
REPORT_DAY = date(2026, 7, 8)
# Daylight saving in New York ends on 2 November 2025 and begins on 8 March 2026.
DAYS = [
    date(2025, 8, 1),
    date(2025, 11, 1),
    date(2025, 12, 31),
    date(2026, 3, 7),
    date(2026, 3, 8),
]
DAYS += [
    date(2026, 5, 31),
    date(2026, 6, 15),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2026, 7, 21),
]
OUTLIER_TIMESTAMPS = [datetime(1900, 1, 1), datetime(9999, 12, 31, 23)]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 2.5, 10, 11, 14, 18)] + [
    timedelta(1, microseconds=-1)
]
DELAYS = [timedelta(0)] * 4 + [
    timedelta(hours=hours) for hours in (-24, -1, 2, 24, 500)
]
DELAYS += [timedelta(1, microseconds=1), timedelta(-1, microseconds=-1)]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "-7.25", "0.01", "10", "10", "90", "490", "1234.56", "9999999999999.99"],
    ),
]
BRANCH_CODES = ["98", "98", "98", "01", "01", "02", "03", "3", "000000003"]
BAD_BRANCH_CODES = [None, "", "S/N", " 3", "+3", "3\n", "３", "1234567890"]
USERS = [f"U{number}" for number in (1, 6, 7, 9, 10, 11, 12, 13, 16, 19, 20)]
USERS += ["u10", " U10", "U9\t", "Ñ7", "\U0001f600", "Ｕ", "", "BLOCKED6"]
LOG_MESSAGES = ["START daily_mart"] * 6
LOG_MESSAGES += [
    "START daily_mart ",
    "START ",
    "START a - INFO - b",
    "START",
    "start x",
]
LOG_MESSAGES += ["LOADED 5"] * 8 + [
    "LOADED 007",
    "LOADED 1234567890",
    "LOADED 5 ",
    "LOADED 5\n",
    "LOADED ５",
]
LOG_MESSAGES += [
    "EMPTY",
    "EMPTY ",
    "FAILED",
    "FAILEDx",
    "FAILED sin conexión - ERROR - LOADED 3",
    "",
]
LOG_TIMESTAMPS = [
    f"2026-03-08 0{hour}:30:0{second},{second}05"
    for hour in (1, 2, 3)
    for second in range(5)
]
LOG_TIMESTAMPS += [
    "2025-11-02 01:30:00,000",
    "1969-12-31 23:59:59,999",
    "2024-02-29 00:00:00,000",
]
BAD_LOG_TIMESTAMPS = [
    "2026-02-30 10:00:00,000",
    "2026-07-08 24:00:00,000",
    "2026-07-08 10:00:60,000",
    "2026-07-0",
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    base_tables = {
        **_generate_advisor_tables(rng),
        **_generate_loan_tables(rng),
        **_generate_marts(rng),
    }
    return {name: rng.with_repeats(rows) for name, rows in base_tables.items()} | {
        "blocked_users": [("BLOCKED6 ",), ("NOBODY",)],
        "branch_targets": _generate_branch_targets(rng),
        "run_log": _generate_log_lines(rng),
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives=(None,), chance=0.08):
        return self.choice(alternatives) if self.random() < chance else default

    def padded(self, text):
        return text if text is None else text + self.choice(["", "", "  "])

    def with_repeats(self, rows):
        with_duplicates = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_advisor_tables(rng):
    """Generate the advisor tables. Assignments with IDs of 100 and above have invalid branch codes."""
    assignments = [(i % 32, rng.choice(BRANCH_CODES)) for i in range(40)] + list(
        enumerate(BAD_BRANCH_CODES, 100)
    )
    return {
        "user_groups": [
            (1, "CREDITOS"),
            (2, "CREDITOS "),
            (2, "CREDITOS"),
            (3, "Creditos"),
            (4, None),
        ]
        + [(None, "CREDITOS")],
        "users": [
            (
                rng.padded(user),
                rng.mostly(1, [2, 2, 3, 4, 9, None], 0.4),
                rng.mostly(f"P{i % 12}"),
            )
            for i, user in enumerate([*USERS, "U1", "U7", None])
        ],
        "staff": [(rng.padded(f"P{i}"),) for i in range(11)] + [(None,)],
        "assignments": [
            (
                rng.mostly(assignment_id),
                rng.padded(rng.mostly(rng.choice(USERS), [None, "STRANGER"])),
                rng.padded(branch_code),
                rng.padded(rng.mostly("A", ["a", "I", None])),
            )
            for assignment_id, branch_code in assignments
        ]
        + [(50, None, "01", "A"), (51, None, "98", "A"), (33, "BLOCKED6", "02", "A")],
    }


def _generate_loan_tables(rng):
    def add_key_noise(account_id, granted_at, note_id):
        return [
            rng.mostly(part, chance=0.03)
            for part in (rng.padded(account_id), granted_at, rng.padded(note_id))
        ]

    loans, balances = [], []
    for _ in range(260):
        day = rng.choice(DAYS + [REPORT_DAY] * 4)
        granted_at = datetime(day.year, day.month, day.day) + rng.choice(TIME_OFFSETS)
        key = (rng.choice(["", *"ABCDEFÑ"]), granted_at, rng.choice("123"))
        assignment_ids = list(range(36)) + (
            list(range(100, 108)) * 3 if day.day in (7, 21) else []
        )
        assignment_id = rng.choice(assignment_ids)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            product = rng.padded(
                rng.mostly(rng.choice(["10", "20"]), ["52", "052", "", None], 0.2)
            )
            loans.append(
                (
                    *add_key_noise(*key),
                    rng.choice(AMOUNTS),
                    product,
                    granted_at + rng.choice(DELAYS),
                )
            )
        grant_period = f"{day:%Y%m}"
        for period in [
            p for p in PERIODS if rng.random() < (0.85 if p >= grant_period else 0.02)
        ]:
            for _ in range(rng.choice([1, 1, 1, 2])):
                assignment_id = rng.mostly(assignment_id, assignment_ids, 0.15)
                expected_at = (
                    granted_at
                    if period == grant_period
                    else datetime.strptime(f"{period}16", "%Y%m%d")
                )
                balances.append(
                    (
                        *add_key_noise(*key),
                        rng.padded(rng.mostly(period, BAD_PERIODS)),
                        rng.mostly(assignment_id),
                        rng.choice(AMOUNTS),
                        rng.choice([None, -1, 0, 0, 0, 8, 9, 30, 31]),
                        expected_at + rng.choice(DELAYS),
                    )
                )
    for granted_at in OUTLIER_TIMESTAMPS:
        key, recorded_at = ("A", granted_at, "1"), datetime(2026, 7, 2)
        loans.append((*key, Decimal(10), "10", recorded_at))
        balances += [
            (*key, f"{granted_at:%Y%m}", i, Decimal(10), 0, recorded_at)
            for i in range(6)
        ]
    return {"loans": loans, "balances": balances}


def _generate_marts(rng):
    def make_monthly_row(entity_ids):
        period = rng.mostly(
            rng.choice(["202507", *PERIODS]), [*BAD_PERIODS[1:], "202607 "], 0.3
        )
        return (
            period,
            rng.choice(entity_ids),
            rng.choice(AMOUNTS[1:]),
            Decimal("0.12"),
            Decimal("0.03"),
        )

    return {
        "daily_mart": [
            (day, f"{day:%Y%m}", branch, 1, Decimal(10))
            for day in [*DAYS[2:], REPORT_DAY, date(2026, 7, 4)]
            for branch in (1, 2, 3, 44)
        ],
        "branch_mart": [make_monthly_row(["01", "44 ", "", None]) for _ in range(60)],
        "advisor_mart": [make_monthly_row(["U1  ", *USERS]) for _ in range(80)],
    }


def _generate_branch_targets(rng):
    return [
        (
            target_id,
            rng.padded(
                rng.mostly(rng.choice([*PERIODS[2:], "202402", "202608"]), BAD_PERIODS)
            ),
            rng.padded(
                rng.mostly(
                    rng.choice(["01", "02", "03", "06", "44", "98"]),
                    ["3", *BAD_BRANCH_CODES],
                )
            ),
            rng.mostly(rng.randint(1, 12), [None, 0, -1], 0.15),
            rng.choice(AMOUNTS),
            rng.mostly(3, [None, 0]),
            datetime(2026, 7, 1) + rng.choice(DELAYS),
            rng.choice([None, "revised  "]),
        )
        for target_id in rng.sample(range(1000), 110)
    ]


def _generate_log_lines(rng):
    """Generate log lines whose IDs mix dense clusters with very large gaps."""
    centres = [-(2**62), 0, 2**16, 2**40, 2**62]
    ids = [centre + offset for centre in centres for offset in range(-40, 40)]
    ids += rng.sample(range(2**17, 2**39), 60) + rng.sample(range(2**41, 2**61), 60)
    lines = []
    for line_id in rng.sample(ids, len(ids)):
        level = rng.mostly(rng.choice(["INFO", "WARNING", "ERROR"]), ["DEBUG", "info"])
        line = f"{rng.mostly(rng.choice(LOG_TIMESTAMPS), BAD_LOG_TIMESTAMPS)} - {level} - {rng.choice(LOG_MESSAGES)}"
        file_name = rng.mostly(
            rng.choice(["a.log", "a.log", "a.log "]), ["", "A.log"], 0.03
        )
        lines.append(
            (line_id, file_name, rng.mostly(line, ["", " " + line, line[:30]]))
        )
    return lines
