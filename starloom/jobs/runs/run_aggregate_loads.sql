-- The open facts after a type 1 load, summed by day and by month.
WITH batch AS (
    FROM contact_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), stored AS (
    FROM fact_contact WHERE valid_to IS NULL
), overwritten AS (
    SELECT d.person_contact_id, b.* FROM stored d JOIN batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
), loaded AS (
    FROM stored ANTI JOIN overwritten USING (person_contact_id)
    UNION ALL BY NAME FROM overwritten
    UNION ALL BY NAME FROM batch ANTI JOIN stored USING (data_key)
), periods AS (
    SELECT 'contact_day' AS target_data, business_run_date AS period_start, * FROM loaded
    UNION ALL
    SELECT 'contact_month', date_trunc('month', business_run_date)::DATE, * FROM loaded
)
SELECT target_data, period_start, platform_id, count(*) AS contacts,
       count(*) FILTER (relationship_score BETWEEN 0 AND 1) AS scored,
       sum(relationship_score) FILTER (relationship_score BETWEEN 0 AND 1) AS score_sum,
       max(last_activity_time) AS last_activity_time
FROM periods
WHERE period_start IS NOT NULL
GROUP BY ALL
