-- Totals of the batches, each row of which becomes one stored row.
WITH persons AS (
    SELECT 'dim_person' AS table_name, platform_id, data_key, score, load_time FROM person_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), contacts AS (
    SELECT 'fact_contact', platform_id, data_key, relationship_score, load_time FROM contact_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
)
SELECT table_name, platform_id, count(*) AS row_count, count(*) FILTER (data_key IS NULL) AS null_key_rows,
       count(*) AS ids, sum(score) AS score_sum, max(load_time) AS last_load_time
FROM (FROM persons UNION ALL FROM contacts)
GROUP BY ALL
