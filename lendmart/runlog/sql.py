"""DuckDB reference queries for cross-checking the run-log reports."""

RUN_CTES = r"""
stamped AS (
    SELECT log_name, line_id, try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           regexp_replace(line[27:], '^[A-Z]+ - ', '') AS message
    FROM run_log
    WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - (INFO|WARNING|ERROR) - ')
          AND year(logged_at) > 0),
starts AS (SELECT *, lead(line_id) OVER (PARTITION BY log_name ORDER BY line_id) AS next_start
           FROM stamped WHERE starts_with(message, 'START ')),
ends AS (SELECT *, CASE WHEN regexp_full_match(message, 'LOADED \d{1,9}') THEN 'loaded'
                        WHEN message = 'EMPTY' THEN 'skipped'
                        WHEN starts_with(message, 'FAILED') THEN 'failed' END AS status
         FROM stamped WHERE status IS NOT NULL),
runs AS (SELECT s.line_id AS start_line_id, s.log_name, s.message[7:] AS target,
                s.logged_at AS started_at, coalesce(e.status, 'unfinished') AS status,
                if(e.status = 'loaded', TRY_CAST(e.message[8:] AS BIGINT), NULL) AS rows_written,
                epoch_ms(e.logged_at) - epoch_ms(s.logged_at) AS duration_ms
         FROM starts s LEFT JOIN ends e
           ON e.log_name = s.log_name AND e.line_id > s.line_id
              AND (next_start IS NULL OR e.line_id < next_start)
         QUALIFY row_number() OVER (PARTITION BY s.line_id ORDER BY e.line_id) = 1)
"""

SYNC_RUNS = f"WITH {RUN_CTES} SELECT * FROM runs"

RUN_HEALTH = f"""WITH {RUN_CTES},
spaced AS (SELECT *, epoch_ms(started_at) - lag(epoch_ms(started_at))
                       OVER (PARTITION BY log_name, target, status ORDER BY started_at) AS gap
           FROM runs)
SELECT log_name, target, count(*) AS runs,
       count(*) FILTER (status IN ('failed', 'unfinished')) AS failed_runs,
       median(duration_ms::DOUBLE) FILTER (status = 'loaded' AND duration_ms >= 0) AS median_ms,
       max(started_at) FILTER (status = 'loaded') AS last_loaded_at,
       max(gap) FILTER (status = 'loaded') AS longest_gap_ms
FROM spaced GROUP BY log_name, target
"""

LAST_LOG_LINES = """
SELECT line_id, log_name, line FROM run_log
QUALIFY row_number() OVER (PARTITION BY log_name ORDER BY line_id DESC) <= 10
"""
