"""DuckDB reference queries that compute the streaming jobs' outputs from the full tables."""

from lendmart.goals.sql import GOAL_CTES
from lendmart.plans.sql import SHARED_CTES

VALID_BRANCH_DAILY_DISBURSEMENTS = f"""WITH {SHARED_CTES}
SELECT * FROM day_totals WHERE branch_id IS NOT NULL
"""

ADVISOR_PORTFOLIO_ALL_MONTHS = f"WITH {SHARED_CTES} SELECT * FROM advisor_totals"

REACHED_GOALS = f"""WITH {GOAL_CTES},
counted AS (SELECT period, branch_number AS branch_id, business_date,
                   row_number() OVER (PARTITION BY period, branch_number ORDER BY granted_at) AS nth,
                   count(*) OVER (PARTITION BY period, branch_number) AS loan_count
            FROM disbursed)
SELECT period, branch_id, target_loans, business_date AS reached_on, loan_count
FROM counted JOIN numbered_goals USING (period, branch_id) WHERE nth = target_loans
"""

DUPLICATE_LOANS = f"""WITH {SHARED_CTES}
SELECT account_id, granted_at, note_id, count(*) AS copies, min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS last_recorded_at, count(DISTINCT (amount, product_type)) > 1 AS conflicting
FROM l WHERE account_id IS NOT NULL AND granted_at IS NOT NULL AND note_id IS NOT NULL
GROUP BY account_id, granted_at, note_id HAVING count(*) > 1
"""

LOAN_BALANCE_MATCHES = f"""WITH {SHARED_CTES}
SELECT l.account_id, l.granted_at, l.note_id, amount, l.recorded_at AS loan_recorded_at,
       assignment_id, b.recorded_at AS balance_recorded_at
FROM l LEFT JOIN b
  ON b.account_id = l.account_id AND b.granted_at = l.granted_at AND b.note_id = l.note_id
     AND b.period = l.period
     AND b.recorded_at BETWEEN l.recorded_at - INTERVAL 24 HOUR AND l.recorded_at + INTERVAL 24 HOUR
"""
