-- Steps and failures per written table and day.
WITH events AS (
    SELECT *, event_status = 'FAILED' AS failed,
           translate(coalesce(regexp_extract(event_query, '(?i)(^|[ \t\r\n])into[ \t\r\n]+([^ \t\r\n]*)', 2), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS target_table
    FROM ctrl_log WHERE event_time IS NOT NULL
)
SELECT target_table, event_time::DATE AS log_date, count(*) AS steps_run, count(*) FILTER (failed) AS failures,
       count(*) FILTER (failed AND coalesce(event_message, '') = '') AS silent_failures,
       last(event_message ORDER BY event_time, event_id) FILTER (failed AND event_message != '') AS last_error
FROM events GROUP BY ALL
