"""DuckDB reference queries for cross-checking the arrears reports that have exact results."""

from lendmart.plans.sql import SHARED_CTES

STATE_CTES = f"""{SHARED_CTES},
states AS (SELECT account_id, granted_at, note_id, period, month_no, max(assignment_id) AS holder,
                  CASE WHEN bool_or(balance > 0 AND days_overdue >= 31) THEN 'late31'
                       WHEN bool_or(balance > 0 AND days_overdue >= 9) THEN 'late9'
                       WHEN bool_or(balance > 0) THEN 'current' ELSE 'closed' END AS state
           FROM traceable WHERE balance IS NOT NULL
           GROUP BY account_id, granted_at, note_id, period, month_no),
moves AS (SELECT n.period, p.state AS from_state, n.state AS to_state
          FROM states p JOIN states n USING (account_id, granted_at, note_id)
          WHERE n.month_no = p.month_no + 1)
"""

ARREARS_VS_TARGETS = f"""WITH {SHARED_CTES},
levels AS (SELECT period, 'advisor' AS level, branch_id, advisor_id, balance, days_overdue FROM owed
           UNION ALL SELECT period, 'branch', branch_id, NULL, balance, days_overdue FROM owed
           UNION ALL SELECT period, 'total', NULL, NULL, balance, days_overdue FROM owed),
sums AS (SELECT period, level, branch_id, advisor_id, sum(balance)::DECIMAL(28, 2) AS portfolio,
                sum(if(days_overdue >= 9, balance, 0)) AS late9,
                sum(if(days_overdue >= 31, balance, 0)) AS late31
         FROM levels GROUP BY period, level, branch_id, advisor_id)
SELECT * EXCLUDE (late9, late31), late9::DOUBLE / portfolio AS arrears9_share,
       late31::DOUBLE / portfolio AS arrears31_share, late9 * 10 <= portfolio AS meets9,
       late31 * 50 <= portfolio AS meets31
FROM sums
"""

VINTAGE_ARREARS = f"""WITH {SHARED_CTES},
aged AS (SELECT strftime(granted_at, '%Y%m') AS cohort, (account_id, granted_at, note_id) AS loan,
                (month_no - year(granted_at) * 12 - month(granted_at))::INT AS age,
                balance > 0 AND days_overdue >= 31 AS is_late
         FROM traceable WHERE age >= 0)
SELECT cohort, age_months, count(DISTINCT loan) AS cohort_loans,
       count(DISTINCT loan) FILTER (is_late AND age <= age_months) AS ever_late31,
       ever_late31 / cohort_loans AS late_share
FROM (SELECT DISTINCT cohort, age AS age_months FROM aged) JOIN aged USING (cohort)
GROUP BY cohort, age_months
"""

ROLL_RATES = f"""WITH {STATE_CTES}
SELECT period, from_state, to_state, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY period, from_state) AS roll_rate
FROM moves GROUP BY period, from_state, to_state
"""

ARREARS_PROJECTION = f"""WITH RECURSIVE {STATE_CTES},
observed AS (SELECT from_state, to_state,
                    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS chance
             FROM moves WHERE from_state <> 'closed' GROUP BY from_state, to_state),
chances AS (FROM observed
            UNION ALL
            SELECT state, state, 1 FROM unnest(['current', 'late9', 'late31', 'closed']) t(state)
            WHERE state NOT IN (SELECT from_state FROM observed)),
projected AS (SELECT holder, 0 AS months_ahead, state, count(*)::DOUBLE AS n
              FROM states WHERE period = '202607' GROUP BY holder, state
              UNION ALL
              SELECT holder, months_ahead + 1, to_state, sum(n * chance)
              FROM projected JOIN chances ON state = from_state
              WHERE months_ahead < 12 GROUP BY holder, months_ahead, to_state)
SELECT holder AS assignment_id, months_ahead, sum(if(state = 'current', n, 0)) AS current_loans,
       sum(if(state = 'late9', n, 0)) AS late9_loans, sum(if(state = 'late31', n, 0)) AS late31_loans,
       sum(if(state = 'closed', n, 0)) AS closed_loans
FROM projected WHERE months_ahead > 0 GROUP BY holder, months_ahead
"""

HANDOVER_NETWORKS = f"""WITH RECURSIVE {SHARED_CTES},
holders AS (SELECT DISTINCT account_id, granted_at, note_id, advisor_id FROM owed),
links AS MATERIALIZED (SELECT DISTINCT x.advisor_id AS one, y.advisor_id AS other
                       FROM holders x JOIN holders y USING (account_id, granted_at, note_id)),
reachable AS (SELECT advisor_id, advisor_id AS member FROM holders
              UNION
              SELECT advisor_id, other FROM reachable JOIN links ON member = one)
SELECT advisor_id, min(member) AS network_id, count(*) AS network_size
FROM reachable GROUP BY advisor_id
"""
