-- Counts of the whole stream per slot and platform.
SELECT time_bucket(INTERVAL 2 HOUR, load_time) AS window_start, platform_id, count(DISTINCT feed_id) AS deliveries,
       count(*) - count(DISTINCT feed_id) AS resent, count(DISTINCT feed_id) FILTER (data_key IS NULL) AS null_keys,
       count(DISTINCT feed_id) FILTER (data_hash IS NULL) AS null_hashes, max(load_time) AS last_load_time
FROM contact_feed WHERE load_time IS NOT NULL GROUP BY ALL
