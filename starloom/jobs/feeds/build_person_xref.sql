-- Each delivered key and hash with the dimension rows that hold it.
WITH states AS (
    SELECT data_key, data_hash, count(*) OVER state AS deliveries, min(load_time) OVER state AS first_seen,
           max(load_time) OVER state AS last_seen, full_name, title, platform_id, organization_id
    FROM (SELECT DISTINCT * FROM person_feed WHERE data_key IS NOT NULL AND data_hash IS NOT NULL)
    WINDOW state AS (PARTITION BY data_key, data_hash)
    QUALIFY row_number() OVER (state ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
)
SELECT s.*,
       (SELECT max(person_id) FROM dim_person d WHERE d.data_key = s.data_key AND d.data_hash = s.data_hash)
           AS version_id,
       (SELECT max(person_id) FROM dim_person d WHERE d.data_key = s.data_key AND valid_to IS NULL) AS current_id
FROM states s
