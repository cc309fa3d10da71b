-- Streaks of failures, found as islands of consecutive positions.
WITH events AS (
    SELECT *, event_status = 'FAILED' AS failed,
           translate(coalesce(regexp_extract(event_query, '(?i)(^|[ \t\r\n])into[ \t\r\n]+([^ \t\r\n]*)', 2), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS target_table
    FROM ctrl_log WHERE event_time IS NOT NULL
), placed AS (
    SELECT *, lead(event_time) OVER in_order AS next_time,
           row_number() OVER in_order
           - row_number() OVER (PARTITION BY target_table, failed ORDER BY event_time, event_id) AS island
    FROM events WHERE target_table != '' AND event_status IS NOT NULL
    WINDOW in_order AS (PARTITION BY target_table ORDER BY event_time, event_id)
)
SELECT first(event_id ORDER BY event_time, event_id) AS first_event_id, target_table, min(event_time) AS started_at,
       max(event_time) AS last_failed_at, count(*) AS failures,
       last(next_time ORDER BY event_time, event_id) AS recovered_at
FROM placed WHERE failed GROUP BY target_table, island
