-- Archive rows per person around one undisturbed type 4 load.
WITH batch AS (
    SELECT *, load_time AS updated_at FROM person_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), archived AS (
    SELECT d.*
    FROM dim_person d JOIN batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
    WHERE d.valid_to IS NULL AND d.valid_from < b.load_time::DATE - 1
), counted AS (
    SELECT person_id, count(*) FILTER (earlier) AS rows_before, count(*) AS rows_after
    FROM (SELECT person_id, true AS earlier FROM hist_person UNION ALL SELECT person_id, false FROM archived)
    GROUP BY person_id
)
SELECT c.*, if(d.valid_to IS NULL AND d.data_hash != b.data_hash, b.data_hash, d.data_hash) AS current_hash
FROM counted c LEFT JOIN dim_person d ON d.person_id = c.person_id LEFT JOIN batch b ON b.data_key = d.data_key
