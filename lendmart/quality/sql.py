"""The quality checks restated as plain DuckDB SQL, for cross-checking."""

from lendmart.plans.sql import SHARED_CTES

SOURCE_KEY_AUDIT = f"""WITH {SHARED_CTES},
names(table_name) AS (
    VALUES ('loans'), ('balances'), ('assignments'), ('users'), ('user_groups'), ('staff')),
keyed(table_name, key) AS (
    SELECT 'loans', hex(account_id) || '/' || granted_at || '/' || hex(note_id) FROM l
    UNION ALL
    SELECT 'balances', hex(account_id) || '/' || granted_at || '/' || hex(note_id) || '/' || period
    FROM b
    UNION ALL SELECT 'assignments', assignment_id::VARCHAR FROM a
    UNION ALL SELECT 'users', user_id FROM u
    UNION ALL SELECT 'user_groups', group_id::VARCHAR FROM g
    UNION ALL SELECT 'staff', person_id FROM s),
counted AS (SELECT table_name, key, count(*) AS copies FROM keyed GROUP BY table_name, key)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS distinct_keys, count(key) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies) FILTER (key IS NOT NULL), 0) AS max_copies
FROM names LEFT JOIN counted USING (table_name) GROUP BY table_name
"""

BROKEN_REFERENCES = f"""WITH {SHARED_CTES},
links(child_table, parent_table) AS (
    VALUES ('loans', 'balances'), ('balances', 'assignments'), ('assignments', 'users'),
           ('users', 'user_groups'), ('users', 'staff')),
children(parent_table, is_null, parents) AS (
    SELECT 'balances', account_id IS NULL OR granted_at IS NULL OR note_id IS NULL,
           (SELECT count(*) FROM b WHERE b.account_id = l.account_id AND b.granted_at = l.granted_at
                                         AND b.note_id = l.note_id AND b.period = l.period)
    FROM l
    UNION ALL SELECT 'assignments', assignment_id IS NULL,
                     (SELECT count(*) FROM a WHERE a.assignment_id = b.assignment_id) FROM b
    UNION ALL SELECT 'users', user_id IS NULL,
                     (SELECT count(*) FROM u WHERE u.user_id = a.user_id) FROM a
    UNION ALL SELECT 'user_groups', group_id IS NULL,
                     (SELECT count(*) FROM g WHERE g.group_id = u.group_id) FROM u
    UNION ALL SELECT 'staff', person_id IS NULL,
                     (SELECT count(*) FROM s WHERE s.person_id = u.person_id) FROM u)
SELECT child_table, parent_table, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null AND parents = 0) AS unmatched_rows,
       count(*) FILTER (parents = 1) AS single_rows, count(*) FILTER (parents > 1) AS multiple_rows
FROM links LEFT JOIN children USING (parent_table) GROUP BY child_table, parent_table
"""

SNAPSHOT_GAPS = f"""WITH {SHARED_CTES}
SELECT account_id, granted_at, note_id, period AS period_before, lead(period) OVER loan AS period_after,
       lead(month_no) OVER loan - month_no - 1 AS missing_months
FROM traceable WINDOW loan AS (PARTITION BY account_id, granted_at, note_id ORDER BY period)
QUALIFY missing_months > 0
"""

DISBURSEMENT_EXCLUSIONS = f"""WITH {SHARED_CTES},
numbered AS (SELECT row_number() OVER () AS row_id, * FROM l),
followed AS (
    SELECT row_id, account_id, granted_at, note_id, amount,
           max(CASE WHEN product_type IS NULL OR product_type = '52' THEN 1
                    WHEN b.recorded_at IS NULL THEN 2
                    WHEN a.status IS NULL THEN 3
                    WHEN u.user_id IS NULL THEN 4
                    WHEN g.group_name IS NULL THEN 5
                    WHEN u.user_id IN (FROM blocked) THEN 6 ELSE 7 END) AS stage
    FROM numbered LEFT JOIN b USING (account_id, granted_at, note_id, period)
         LEFT JOIN a ON a.assignment_id = b.assignment_id AND a.status = 'A'
         LEFT JOIN u ON u.user_id = a.user_id
         LEFT JOIN g ON g.group_id = u.group_id AND g.group_name = 'CREDITOS'
    GROUP BY row_id, account_id, granted_at, note_id, amount)
SELECT account_id, granted_at, note_id, amount,
       ['product', 'no_balance', 'no_active_assignment', 'no_user', 'not_credit_group',
        'blocked'][stage] AS reason
FROM followed WHERE stage < 7
"""

PORTFOLIO_BRIDGE = f"""WITH {SHARED_CTES},
matched AS (SELECT period, coalesce(balance, 0) AS balance,
                   (SELECT count(*) FROM advisors e WHERE e.assignment_id = d.assignment_id) AS advised,
                   (SELECT count(*) FROM advisors e JOIN s USING (person_id)
                    WHERE e.assignment_id = d.assignment_id) AS k
            FROM dated d)
SELECT period, sum(balance)::DECIMAL(28, 2) AS raw_total,
       sum(if(balance <= 0, balance, 0))::DECIMAL(28, 2) AS not_positive,
       sum(if(balance > 0 AND advised = 0, balance, 0))::DECIMAL(28, 2) AS no_advisor,
       sum(if(balance > 0 AND advised > 0 AND k = 0, balance, 0))::DECIMAL(28, 2) AS no_staff,
       sum(if(balance > 0 AND k > 0, balance * (k - 1), 0))::DECIMAL(28, 2) AS multiplied,
       sum(if(balance > 0, balance * k, 0))::DECIMAL(28, 2) AS reported
FROM matched GROUP BY period
"""

SUPERSEDED_BALANCES = f"""WITH {SHARED_CTES},
marked AS (SELECT *, account_id IS NULL OR granted_at IS NULL OR note_id IS NULL
                     OR row_number() OVER (PARTITION BY account_id, granted_at, note_id, period
                                           ORDER BY recorded_at DESC, balance DESC NULLS LAST,
                                                    assignment_id DESC NULLS LAST) = 1 AS stands
           FROM dated)
SELECT period, branch_id, sum(balance)::DECIMAL(28, 2) AS reported,
       sum(if(stands, balance, 0))::DECIMAL(28, 2) AS corrected,
       sum(if(stands, 0, balance))::DECIMAL(28, 2) AS overstated
FROM marked JOIN advisors USING (assignment_id) JOIN s USING (person_id)
WHERE balance > 0 GROUP BY period, branch_id
"""

UNPLACED_DISBURSEMENTS = f"""WITH {SHARED_CTES}
SELECT business_date, branch_id, advisor_id, account_id, granted_at, note_id, count(*) AS loan_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS loan_amount
FROM disbursed WHERE branch_number IS NULL GROUP BY ALL
"""

LATE_DISBURSEMENTS = f"""WITH {SHARED_CTES},
delayed AS (SELECT *, greatest(known_at::DATE - business_date, 0) AS delay FROM disbursed)
SELECT business_date, branch_id, count(*) AS loan_count, count(*) FILTER (delay > 0) AS late_count,
       coalesce(sum(amount) FILTER (delay > 0), 0)::DECIMAL(28, 2) AS late_amount,
       max(delay)::INT AS max_delay_days
FROM delayed GROUP BY business_date, branch_id
"""

DAILY_MART_DRIFT = f"""WITH {SHARED_CTES},
stored AS (SELECT business_date, branch_id, count(*) AS copies, sum(loan_count)::BIGINT AS stored_count,
                  sum(loan_amount)::DECIMAL(28, 2) AS stored_amount
           FROM daily_mart GROUP BY business_date, branch_id)
SELECT business_date, branch_id,
       CASE WHEN copies IS NULL THEN 'missing' WHEN loan_count IS NULL THEN 'extra'
            WHEN copies > 1 THEN 'repeated'
            WHEN loan_count <> stored_count OR loan_amount <> stored_amount THEN 'differs'
       END AS finding,
       loan_count AS source_count, loan_amount AS source_amount, stored_count, stored_amount
FROM (FROM day_totals WHERE branch_id IS NOT NULL) FULL JOIN stored USING (business_date, branch_id)
WHERE finding IS NOT NULL
"""

ADVISOR_MART_DRIFT = f"""WITH {SHARED_CTES},
recomputed AS (SELECT period, advisor_id, sum(balance)::DECIMAL(28, 2) AS source_portfolio
               FROM owed GROUP BY period, advisor_id),
stored AS (SELECT rtrim(period, ' ') AS period, rtrim(advisor_id, ' ') AS advisor_id,
                  sum(opening_portfolio)::DECIMAL(28, 2) AS stored_portfolio
           FROM advisor_mart GROUP BY 1, 2)
SELECT period, advisor_id,
       CASE WHEN stored_portfolio IS NULL THEN 'missing' WHEN source_portfolio IS NULL THEN 'extra'
            ELSE 'differs' END AS finding,
       source_portfolio, stored_portfolio
FROM recomputed FULL JOIN stored USING (period, advisor_id)
WHERE source_portfolio IS DISTINCT FROM stored_portfolio AND period IN (SELECT period FROM owed)
"""

MART_TOTALS = f"""WITH {SHARED_CTES},
by_branch AS (SELECT rtrim(period, ' ') AS period, sum(opening_portfolio) AS x FROM branch_mart
              GROUP BY 1),
by_advisor AS (SELECT rtrim(period, ' ') AS period, sum(opening_portfolio) AS y FROM advisor_mart
               GROUP BY 1),
by_source AS (SELECT period, sum(balance) AS z FROM owed GROUP BY 1)
SELECT period, x::DECIMAL(28, 2) AS branch_total, y::DECIMAL(28, 2) AS advisor_total,
       z::DECIMAL(28, 2) AS source_total, (x - y)::DECIMAL(28, 2) AS mart_gap,
       (x - z)::DECIMAL(28, 2) AS source_gap
FROM by_branch FULL JOIN by_advisor USING (period) FULL JOIN by_source USING (period)
"""
