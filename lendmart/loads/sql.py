"""Reference DuckDB queries that compute the expected load results from the source tables."""

from lendmart.plans.sql import SHARED_CTES

MART_CTES = f"""{SHARED_CTES},
loadable AS (SELECT * FROM day_totals
             WHERE business_date NOT IN (SELECT business_date FROM day_totals WHERE branch_id IS NULL)),
advisor_rows AS (SELECT * EXCLUDE (branch_id) FROM advisor_totals),
new_daily AS (SELECT * FROM loadable WHERE business_date = DATE '2026-07-08'),
new_branch AS (SELECT * FROM branch_totals WHERE period = '202607'),
new_advisor AS (SELECT * FROM advisor_rows WHERE period = '202607'),
synced_daily AS (FROM daily_mart ANTI JOIN new_daily USING (business_date) UNION ALL FROM new_daily),
synced_branch AS (FROM branch_mart ANTI JOIN new_branch USING (period) UNION ALL FROM new_branch),
synced_advisor AS (FROM advisor_mart ANTI JOIN new_advisor USING (period) UNION ALL FROM new_advisor),
stored AS (SELECT 'daily_mart' AS target, business_date::VARCHAR AS slice, loan_amount AS money
           FROM synced_daily
           UNION ALL SELECT 'branch_mart', period, opening_portfolio FROM synced_branch
           UNION ALL SELECT 'advisor_mart', period, opening_portfolio FROM synced_advisor)
"""

DAILY_MART_AFTER_SYNC = f"WITH {MART_CTES} SELECT * FROM synced_daily"

BRANCH_MART_AFTER_SYNC = f"WITH {MART_CTES} SELECT * FROM synced_branch"

ADVISOR_MART_AFTER_SYNC = f"WITH {MART_CTES} SELECT * FROM synced_advisor"

ADVISOR_TABLE_AFTER_DATABASE_SYNC = f"""WITH {MART_CTES}
SELECT * FROM advisor_mart WHERE rtrim(period, ' ') NOT IN (SELECT period FROM new_advisor)
UNION ALL FROM new_advisor
"""

DAILY_MART_AFTER_BACKFILL = f"""WITH {MART_CTES}
SELECT * FROM daily_mart ANTI JOIN loadable USING (business_date) UNION ALL FROM loadable
"""

DAILY_MART_AFTER_LATE_RELOAD = f"""WITH {MART_CTES},
arrivals AS (SELECT granted_at, recorded_at FROM l
             UNION ALL
             SELECT granted_at, recorded_at FROM b WHERE period = strftime(granted_at, '%Y%m')),
reloaded AS (SELECT * FROM loadable WHERE business_date IN
               (SELECT granted_at::DATE FROM arrivals WHERE recorded_at >= TIMESTAMP '2026-07-01'))
SELECT * FROM daily_mart ANTI JOIN reloaded USING (business_date) UNION ALL FROM reloaded
"""

DAILY_MART_AFTER_EACH_RERUN = f"""WITH {SHARED_CTES},
runs(run_no, hours) AS (VALUES (1, 10), (2, 12), (3, 15), (4, 18), (5, 24)),
seen AS (SELECT run_no AS written_by, business_date, period, branch_number AS branch_id,
                count(*) AS loan_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS loan_amount
         FROM runs JOIN disbursed ON known_at < TIMESTAMP '2026-07-08' + to_hours(hours)
         WHERE business_date = DATE '2026-07-08'
         GROUP BY run_no, business_date, period, branch_number),
loaded AS (SELECT written_by FROM seen GROUP BY written_by HAVING count(branch_id) = count(*)),
shown AS (SELECT run_no, max(written_by) AS written_by
          FROM runs JOIN loaded ON written_by <= run_no GROUP BY run_no)
SELECT * EXCLUDE (written_by) FROM shown JOIN seen USING (written_by)
"""

DAILY_LOAD_AUDIT = f"""WITH {SHARED_CTES},
days AS (SELECT DATE '2026-07-01' + n::INT AS business_date FROM range(31) t(n))
SELECT 'daily_mart' AS target, business_date::VARCHAR AS slice,
       CASE WHEN count(loan_count) = 0 THEN 'skipped'
            WHEN count(branch_id) < count(*) THEN 'failed' ELSE 'loaded' END AS status,
       if(status = 'loaded', count(*), 0) AS rows_written,
       if(status = 'failed', 'a row has no usable branch_id', NULL) AS error
FROM days LEFT JOIN day_totals USING (business_date) GROUP BY business_date
"""

MONTHS_AFTER_SKIP_AND_LOAD = f"""WITH {MART_CTES}
SELECT * FROM (SELECT *, 'skipped' AS status FROM advisor_mart ANTI JOIN advisor_rows USING (period)
               UNION ALL SELECT *, 'loaded' FROM advisor_rows)
WHERE period IN ('202507', '202508')
"""

MAPPED_BALANCES_AFTER_SYNC = """
SELECT period, note_id AS account_id, balances.account_id AS borrower_id, balance AS outstanding
FROM balances WHERE period = '202606' OR recorded_at < TIMESTAMP '2026-06-16'
"""

MONTH_TOTALS_AFTER_MONTHLY_RUN = f"""WITH {MART_CTES}
SELECT target, slice AS period, count(*) AS row_count, sum(money)::DECIMAL(28, 2) AS portfolio_total,
       slice = '202607' AND EXISTS (FROM new_branch) AS reloaded
FROM stored WHERE target <> 'daily_mart' GROUP BY target, slice
"""

BAD_MAPPING_OUTCOMES = f"""WITH {MART_CTES}
SELECT 'branch_mart' AS target, if(EXISTS (FROM new_branch), 'failed', 'skipped') AS status,
       0::BIGINT AS rows_written, count(*) AS slice_rows,
       coalesce(sum(opening_portfolio), 0)::DECIMAL(28, 2) AS slice_total,
       if(EXISTS (FROM new_branch), 'missing columns: region_id', NULL) AS error
FROM branch_mart WHERE period = '202607'
UNION ALL
SELECT 'advisor_mart', if(EXISTS (FROM new_advisor), 'loaded', 'skipped'),
       (SELECT count(*) FROM new_advisor), count(*),
       coalesce(sum(opening_portfolio), 0)::DECIMAL(28, 2), NULL
FROM synced_advisor WHERE period = '202607'
"""

FULL_REFRESH_OUTCOMES = f"""WITH {MART_CTES},
steps AS (SELECT 1 AS step, 'daily_mart' AS target, '2026-07-08' AS slice, count(*) AS rows_written,
                 EXISTS (FROM day_totals WHERE business_date = DATE '2026-07-08') AS had_rows
          FROM new_daily
          UNION ALL SELECT 2, 'branch_mart', '202607', count(*), count(*) > 0 FROM new_branch
          UNION ALL SELECT 3, 'advisor_mart', '202607', count(*), count(*) > 0 FROM new_advisor)
SELECT step, target, steps.slice,
       CASE WHEN rows_written > 0 THEN 'loaded' WHEN had_rows THEN 'failed' ELSE 'skipped' END
         AS status,
       rows_written, count(stored.slice) AS rows_stored,
       sum(if(stored.slice = steps.slice, money, 0))::DECIMAL(28, 2) AS slice_total
FROM steps LEFT JOIN stored USING (target)
GROUP BY step, target, steps.slice, rows_written, had_rows
"""

PORTFOLIO_MARTS_AFTER_BACKFILL = f"""WITH {MART_CTES}
SELECT 'branch_mart' AS target, * RENAME (branch_id AS unit_id)
FROM (FROM branch_mart ANTI JOIN branch_totals USING (period) UNION ALL FROM branch_totals)
UNION ALL
SELECT 'advisor_mart', *
FROM (FROM advisor_mart ANTI JOIN advisor_rows USING (period) UNION ALL FROM advisor_rows)
"""

LOANS_BY_APPENDING_RUN = """
SELECT account_id, granted_at, note_id, amount, product_type, recorded_at,
       CASE WHEN recorded_at < TIMESTAMP '2026-07-01' THEN 1
            WHEN recorded_at < TIMESTAMP '2026-07-09' THEN 2 ELSE 3 END AS run_no
FROM loans
"""

LANDED_BALANCES = f"""WITH {SHARED_CTES}
SELECT *, CASE WHEN account_id IS NULL OR granted_at IS NULL OR note_id IS NULL THEN 'null_key'
               WHEN period IS NULL OR period NOT IN (SELECT period FROM dated) THEN 'bad_period'
               WHEN assignment_id IS NULL THEN 'null_assignment'
               WHEN balance IS NULL THEN 'null_balance' END AS reject_reason
FROM b
"""

CURRENT_BALANCES = f"""WITH {SHARED_CTES}
SELECT * EXCLUDE (month_no) FROM traceable
QUALIFY row_number() OVER (PARTITION BY account_id, granted_at, note_id
                           ORDER BY period DESC, recorded_at DESC, balance DESC NULLS LAST,
                                    days_overdue DESC NULLS LAST, assignment_id DESC NULLS LAST) = 1
"""

DAILY_LOAN_VOLUME = f"""WITH {SHARED_CTES}
SELECT granted_at::DATE AS business_date, period, count(note_id) AS note_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS loan_amount
FROM l WHERE granted_at IS NOT NULL AND product_type <> '52' GROUP BY business_date, period
"""

LAST_HISTORY_ENTRIES = f"""WITH {SHARED_CTES},
runs AS (SELECT unnest(range(1, 8))::INT AS run_no,
                make_date(2026, 7, unnest([6, 7, 8, 8, 9, 28, 21])) AS business_date),
ends AS (SELECT run_no, business_date,
                CASE WHEN count(loan_count) = 0 THEN 'skipped'
                     WHEN count(branch_id) < count(*) THEN 'failed' ELSE 'loaded' END AS event,
                if(event = 'loaded', count(*), NULL) AS rows_written,
                if(event = 'failed', 'a row has no usable branch_id', NULL) AS error
         FROM runs LEFT JOIN day_totals USING (business_date) GROUP BY run_no, business_date)
SELECT * FROM (FROM ends UNION ALL SELECT *, 'started', NULL, NULL FROM runs) WHERE run_no > 2
"""

SOURCE_CONTROL_TOTALS = """
SELECT table_name, slice, count(*) AS row_count, sum(money)::DECIMAL(28, 2) AS money_total
FROM (SELECT 'loans' AS table_name, granted_at::DATE::VARCHAR AS slice, coalesce(amount, 0) AS money FROM loans
      UNION ALL SELECT 'balances', if(regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2]) *'), period[:6], NULL),
                       coalesce(balance, 0)
                FROM balances
      UNION ALL SELECT 'assignments', NULL, NULL FROM assignments
      UNION ALL SELECT 'users', NULL, NULL FROM users
      UNION ALL SELECT 'user_groups', NULL, NULL FROM user_groups
      UNION ALL SELECT 'staff', NULL, NULL FROM staff)
GROUP BY table_name, slice
"""
