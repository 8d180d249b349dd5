"""The goal reports restated as plain DuckDB SQL, for cross-checking."""

from lendmart.plans.sql import SHARED_CTES

GOAL_CTES = f"""{SHARED_CTES},
entries AS (SELECT * REPLACE (rtrim(period, ' ') AS period, rtrim(branch_id, ' ') AS branch_id)
            FROM branch_targets),
goals AS (SELECT period, branch_id, target_loans, target_amount, advisor_count, target_id
          FROM entries
          WHERE regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])')
                AND regexp_full_match(branch_id, '[0-9][0-9]')
                AND target_loans > 0 AND target_amount > 0 AND advisor_count > 0
          QUALIFY row_number() OVER (PARTITION BY period, branch_id
                                     ORDER BY received_at DESC, target_id DESC) = 1),
numbered_goals AS (SELECT * REPLACE (TRY_CAST(branch_id AS INT) AS branch_id) FROM goals)
"""

CURRENT_GOALS = f"WITH {GOAL_CTES} SELECT * FROM goals"

MISSING_GOALS = f"""WITH {GOAL_CTES}
SELECT period, branch_id,
       if(EXISTS (FROM entries e WHERE e.period = d.period AND e.branch_id = d.branch_id),
          'invalid', 'not_sent') AS reason,
       count(*) AS loan_count, count(DISTINCT advisor_id) AS advisors
FROM disbursed d ANTI JOIN goals USING (period, branch_id)
WHERE regexp_full_match(branch_id, '[0-9][0-9]') GROUP BY period, branch_id
"""

PROPOSED_GOALS = f"""WITH {GOAL_CTES},
months AS (SELECT period, branch_id, count(*)::DOUBLE AS n, coalesce(sum(amount), 0)::DOUBLE AS money,
                  0.7 ** row_number() OVER (PARTITION BY branch_id ORDER BY period DESC) AS weight
           FROM disbursed WHERE period < '202608' GROUP BY period, branch_id),
shares AS (SELECT *, (SELECT sum(weight) FILTER (o.n <= m.n) / sum(weight) FROM months o
                      WHERE o.branch_id = m.branch_id) AS share
           FROM months m),
habits AS (SELECT branch_id, min(n) FILTER (share >= 0.5) AS lent, median(money / n) AS size,
                  median(target_loans / n) AS past_stretch
           FROM shares LEFT JOIN goals USING (period, branch_id) GROUP BY branch_id),
staffed AS (SELECT branch_id, count(DISTINCT advisor_id) AS staff FROM advisors
            WHERE regexp_full_match(branch_id, '[0-9][0-9]') GROUP BY branch_id),
earlier AS (SELECT DISTINCT ON (branch_id) * FROM goals WHERE period < '202608' ORDER BY period DESC),
usual AS (SELECT branch_id, staff AS advisor_count,
                 coalesce(lent, target_loans, staff * (sum(lent) OVER () / sum(staff) FILTER (lent > 0) OVER ()), 0)
                   AS usual_loans,
                 coalesce(size, target_amount::DOUBLE / target_loans, median(size) OVER (), 0) AS usual_size,
                 least(greatest(past_stretch, 1.0), 1.25) AS stretch,
                 CASE WHEN lent > 0 THEN 'lending' WHEN target_loans > 0 THEN 'goals' ELSE 'staff' END AS basis
          FROM staffed LEFT JOIN habits USING (branch_id) LEFT JOIN earlier USING (branch_id))
SELECT '202608' AS period, branch_id,
       greatest(ceil(round(usual_loans * stretch, 6)), 1)::BIGINT AS target_loans,
       (greatest(ceil(round(target_loans * usual_size / 100, 6)), 1) * 100)::DECIMAL(18, 2)
         AS target_amount,
       * EXCLUDE (branch_id)
FROM usual WHERE branch_id NOT IN (SELECT branch_id FROM goals WHERE period = '202608')
"""

BRANCH_SCORECARD = f"""WITH {GOAL_CTES},
lent AS (SELECT period, branch_number AS branch_id, count(*) AS n, sum(amount) AS money
         FROM disbursed WHERE branch_number IS NOT NULL GROUP BY period, branch_number),
held AS (SELECT period, branch_number AS branch_id, sum(balance) AS balance
         FROM owed WHERE branch_number IS NOT NULL GROUP BY period, branch_number)
SELECT period, branch_id, coalesce(n, 0) AS loan_count,
       coalesce(money, 0)::DECIMAL(28, 2) AS loan_amount,
       coalesce(balance, 0)::DECIMAL(28, 2) AS portfolio, target_loans, target_amount,
       loan_count / target_loans AS count_attainment,
       loan_amount::DOUBLE / target_amount AS amount_attainment,
       loan_count / advisor_count AS loans_per_advisor
FROM lent FULL JOIN held USING (period, branch_id) FULL JOIN numbered_goals USING (period, branch_id)
"""

MONTH_TO_DATE_PROGRESS = f"""WITH {GOAL_CTES},
firsts AS (SELECT *, try_strptime(period, '%Y%m') AS first_day FROM numbered_goals),
calendar AS (SELECT *, unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE
                       AS business_date
             FROM firsts)
SELECT business_date, period, branch_id, coalesce(d.loan_count, 0) AS loan_count,
       coalesce(d.loan_amount, 0) AS loan_amount,
       coalesce(sum(d.loan_count) OVER so_far, 0)::BIGINT AS mtd_count,
       coalesce(sum(d.loan_amount) OVER so_far, 0)::DECIMAL(28, 2) AS mtd_amount,
       mtd_count / target_loans AS count_attainment,
       mtd_amount::DOUBLE / target_amount AS amount_attainment
FROM calendar LEFT JOIN day_totals d USING (business_date, period, branch_id)
WINDOW so_far AS (PARTITION BY period, branch_id ORDER BY business_date)
"""

ADVISOR_PRODUCTIVITY = f"""WITH {GOAL_CTES},
roster AS (SELECT DISTINCT unnest((SELECT list(DISTINCT period) FROM disbursed)) AS period, branch_id,
                  advisor_id
           FROM advisors),
figures AS (SELECT r.period, r.branch_id, r.advisor_id, count(d.period) AS loan_count,
                   coalesce(sum(amount), 0)::DECIMAL(28, 2) AS loan_amount
            FROM roster r LEFT JOIN disbursed d
              ON d.period = r.period AND d.advisor_id = r.advisor_id
                 AND d.branch_id IS NOT DISTINCT FROM r.branch_id
            GROUP BY r.period, r.branch_id, r.advisor_id)
SELECT figures.*,
       rank() OVER (PARTITION BY period, branch_id ORDER BY loan_amount DESC)::INT AS branch_rank,
       loan_amount::DOUBLE * advisor_count / target_amount AS attainment
FROM figures LEFT JOIN goals USING (period, branch_id)
"""
