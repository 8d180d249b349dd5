"""DuckDB reference queries over the source tables, used to cross-check the Spark reports.

These queries use plain joins that produce every matching row, whereas the Spark plans weight rows
by duplicate count and split skewed keys.
"""

# CTEs shared by the reference queries in all packages. Unreferenced CTEs are not evaluated.
SHARED_CTES = """
l AS (SELECT rtrim(account_id, ' ') AS account_id, granted_at, rtrim(note_id, ' ') AS note_id,
             amount, rtrim(product_type, ' ') AS product_type, recorded_at,
             strftime(granted_at, '%Y%m') AS period
      FROM loans),
b AS (SELECT rtrim(account_id, ' ') AS account_id, granted_at, rtrim(note_id, ' ') AS note_id,
             rtrim(period, ' ') AS period, assignment_id, balance, days_overdue, recorded_at
      FROM balances),
a AS (SELECT assignment_id, rtrim(user_id, ' ') AS user_id, rtrim(branch_code, ' ') AS branch_code,
             rtrim(status, ' ') AS status
      FROM assignments),
u AS (SELECT rtrim(user_id, ' ') AS user_id, group_id, rtrim(person_id, ' ') AS person_id FROM users),
g AS (SELECT group_id, rtrim(group_name, ' ') AS group_name FROM user_groups),
s AS (SELECT rtrim(person_id, ' ') AS person_id FROM staff),
blocked AS (SELECT rtrim(user_id, ' ') AS user_id FROM blocked_users),
dated AS (SELECT *, TRY_CAST(period[1:4] AS INT) * 12 + TRY_CAST(period[5:6] AS INT) AS month_no
          FROM b WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')),
traceable AS (SELECT * FROM dated
              WHERE account_id IS NOT NULL AND granted_at IS NOT NULL AND note_id IS NOT NULL),
rules(code, ending, branch) AS (
    VALUES ('98', '10', '10'), ('98', '11', '11'), ('98', '12', '12'), ('98', '13', '13'),
           ('98', '6', '06'), ('98', '7', '07'), ('01', '9', '09')),
placed AS (SELECT a.*, coalesce(branch, branch_code) AS branch_id,
                  CASE WHEN regexp_full_match(branch_id, '[0-9]{1,9}')
                       THEN TRY_CAST(branch_id AS INT) END AS branch_number
           FROM a LEFT JOIN rules ON branch_code = code AND ends_with(user_id, ending)),
advisors AS (SELECT assignment_id, user_id AS advisor_id, branch_code, branch_id, branch_number,
                    person_id
             FROM placed JOIN u USING (user_id) JOIN g USING (group_id)
             WHERE status = 'A' AND group_name = 'CREDITOS' AND user_id NOT IN (FROM blocked)),
disbursed AS (SELECT granted_at::DATE AS business_date, period, branch_id, advisor_id, account_id,
                     granted_at, note_id, product_type, amount,
                     greatest(l.recorded_at, b.recorded_at) AS known_at, branch_number
              FROM l JOIN b USING (account_id, granted_at, note_id, period)
                     JOIN advisors USING (assignment_id)
              WHERE product_type <> '52'),
owed AS (SELECT period, branch_id, branch_code, advisor_id, account_id, granted_at, note_id, balance,
                days_overdue, branch_number, month_no
         FROM dated JOIN advisors USING (assignment_id) JOIN s USING (person_id)
         WHERE balance > 0),
day_totals AS (SELECT business_date, period, branch_number AS branch_id, count(*) AS loan_count,
                      coalesce(sum(amount), 0)::DECIMAL(28, 2) AS loan_amount
               FROM disbursed GROUP BY business_date, period, branch_number),
advisor_totals AS (SELECT period, advisor_id, branch_id,
                          sum(balance)::DECIMAL(28, 2) AS opening_portfolio,
                          0.10::DECIMAL(2, 2) AS arrears9_target,
                          0.02::DECIMAL(2, 2) AS arrears31_target
                   FROM owed GROUP BY period, advisor_id, branch_id),
branch_totals AS (SELECT period, branch_id, sum(balance)::DECIMAL(28, 2) AS opening_portfolio,
                         0.10::DECIMAL(2, 2) AS arrears9_target,
                         0.02::DECIMAL(2, 2) AS arrears31_target
                  FROM owed GROUP BY period, branch_id)
"""

ELIGIBLE_ADVISORS = f"""WITH {SHARED_CTES}
SELECT assignment_id, advisor_id, branch_id, person_id FROM advisors
"""

RESOLVED_BRANCHES = f"""WITH {SHARED_CTES}
SELECT assignment_id, user_id, branch_code,
       CASE WHEN branch_code = '01' AND user_id IS NULL THEN NULL ELSE branch_id END AS branch_id,
       branch_number
FROM placed
"""

BRANCH_PORTFOLIO = f"""WITH {SHARED_CTES}
SELECT period, branch_id, opening_portfolio, arrears9_target AS cpp_target,
       arrears31_target AS deficient_target
FROM branch_totals WHERE period = '202607'
"""

ADVISOR_PORTFOLIO = f"""WITH {SHARED_CTES}
SELECT * FROM advisor_totals WHERE period = '202607'
"""

DAILY_DISBURSEMENTS = f"""WITH {SHARED_CTES}
SELECT * FROM day_totals
"""

DISBURSEMENT_DETAIL = f"""WITH {SHARED_CTES}
SELECT * EXCLUDE (branch_number) FROM disbursed
"""

PORTFOLIO_DETAIL = f"""WITH {SHARED_CTES}
SELECT * EXCLUDE (branch_number, month_no) FROM owed
"""

LATEST_DISBURSEMENTS = f"""WITH {SHARED_CTES},
scoped AS (SELECT 'branch' AS scope, branch_id AS part, * FROM disbursed
           UNION ALL SELECT 'all', NULL, * FROM disbursed)
SELECT scope, branch_id,
       row_number() OVER (PARTITION BY scope, part
                          ORDER BY granted_at DESC, account_id DESC, note_id DESC, advisor_id DESC,
                                   branch_id DESC NULLS LAST, amount DESC NULLS LAST)::INT AS row_no,
       advisor_id, account_id, granted_at, note_id, amount
FROM scoped QUALIFY row_no <= 10
"""

DISBURSEMENT_SUBTOTALS = f"""WITH {SHARED_CTES}
SELECT grouping(period, branch_id, product_type)::INT AS rolled_up, period, branch_id, product_type,
       count(*) AS loan_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS loan_amount,
       count(DISTINCT account_id) AS borrowers
FROM disbursed GROUP BY CUBE (period, branch_id, product_type) HAVING count(*) > 0
"""

BRANCH_RULE_IMPACT = f"""WITH {SHARED_CTES}
SELECT period, branch_code, branch_id, branch_id IS DISTINCT FROM branch_code AS reassigned,
       count(DISTINCT advisor_id) AS advisors, count(*) AS balance_rows,
       sum(balance)::DECIMAL(28, 2) AS portfolio,
       sum(balance)::DOUBLE / sum(sum(balance)) OVER (PARTITION BY period, branch_code) AS share
FROM owed GROUP BY period, branch_code, branch_id
"""

PORTFOLIO_MOVEMENT = f"""WITH {SHARED_CTES},
held AS (SELECT month_no, branch_id, sum(balance) AS balance,
                dense_rank() OVER (ORDER BY account_id, granted_at, note_id) AS loan
         FROM owed GROUP BY month_no, branch_id, account_id, granted_at, note_id),
paired AS (SELECT coalesce(n.month_no, p.month_no + 1) AS month_no, coalesce(n.loan, p.loan) AS loan,
                  coalesce(n.branch_id, p.branch_id) AS branch_id, p.balance AS was, n.balance AS now
           FROM held n FULL JOIN held p
             ON n.loan = p.loan AND n.month_no = p.month_no + 1
                AND n.branch_id IS NOT DISTINCT FROM p.branch_id),
flagged AS (SELECT *, count(was) OVER (PARTITION BY month_no, loan) > 0 AS known_before,
                   count(now) OVER (PARTITION BY month_no, loan) > 0 AS known_now
            FROM paired),
months AS (SELECT DISTINCT period, month_no FROM owed)
SELECT period, branch_id,
       coalesce(sum(was), 0)::DECIMAL(28, 2) AS opening,
       sum(if(was IS NULL AND NOT known_before, now, 0))::DECIMAL(28, 2) AS entered,
       sum(if(was IS NULL AND known_before, now, 0))::DECIMAL(28, 2) AS moved_in,
       sum(if(now IS NULL AND known_now, was, 0))::DECIMAL(28, 2) AS moved_out,
       sum(if(now IS NULL AND NOT known_now, was, 0))::DECIMAL(28, 2) AS exited,
       coalesce(sum(now - was), 0)::DECIMAL(28, 2) AS net_change,
       coalesce(sum(now), 0)::DECIMAL(28, 2) AS closing
FROM flagged JOIN months USING (month_no)
WHERE month_no - 1 IN (SELECT month_no FROM months)
GROUP BY period, branch_id
"""

LOAN_MONTH_SNAPSHOT = f"""WITH {SHARED_CTES}
SELECT account_id, granted_at, note_id, product_type, amount, assignment_id, balance,
       amount::DECIMAL(27, 2) - balance AS repaid
FROM l JOIN b USING (account_id, granted_at, note_id) WHERE b.period = '202607'
"""

LOAN_ASSIGNMENT_HISTORY = f"""WITH {SHARED_CTES},
holders AS (SELECT * FROM traceable WHERE assignment_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY account_id, granted_at, note_id, period
                                       ORDER BY recorded_at DESC, assignment_id DESC) = 1),
islands AS (SELECT *,
                   row_number() OVER (PARTITION BY account_id, granted_at, note_id ORDER BY period)
                   - row_number() OVER (PARTITION BY account_id, granted_at, note_id, assignment_id
                                        ORDER BY period) AS island
            FROM holders),
spells AS (SELECT account_id, granted_at, note_id, assignment_id, min(period) AS from_period,
                  max(period) AS to_period
           FROM islands GROUP BY account_id, granted_at, note_id, assignment_id, island)
SELECT account_id, granted_at, note_id, row_number() OVER loan::INT AS spell_no, assignment_id,
       from_period, to_period, lead(from_period) OVER loan IS NULL AS is_latest
FROM spells WINDOW loan AS (PARTITION BY account_id, granted_at, note_id ORDER BY from_period)
"""
