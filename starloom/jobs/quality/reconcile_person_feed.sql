-- Each key's latest delivery (s) against its newest open row (d).
WITH s AS (
    FROM person_feed WHERE data_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), d AS (
    FROM dim_person WHERE data_key IS NOT NULL AND valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY person_id DESC) = 1
), compared AS (
    SELECT data_key, feed_id, person_id, s.data_hash != d.data_hash AS changed, s.load_time < d.load_time AS older,
           if(feed_id IS NULL OR person_id IS NULL, NULL, concat_ws(',',
               if(s.full_name IS DISTINCT FROM d.full_name, 'full_name', NULL),
               if(s.first_name IS DISTINCT FROM d.first_name, 'first_name', NULL),
               if(s.last_name IS DISTINCT FROM d.last_name, 'last_name', NULL),
               if(s.title IS DISTINCT FROM d.title, 'title', NULL),
               if(s.photo_url IS DISTINCT FROM d.photo_url, 'photo_url', NULL),
               if(s.score IS DISTINCT FROM d.score, 'score', NULL),
               if(s.platform_id IS DISTINCT FROM d.platform_id, 'platform_id', NULL),
               if(s.organization_id IS DISTINCT FROM d.organization_id, 'organization_id', NULL))) AS differing
    FROM s FULL JOIN d USING (data_key)
)
SELECT data_key, feed_id, person_id,
       CASE WHEN person_id IS NULL THEN 'not_loaded' WHEN feed_id IS NULL THEN 'not_in_source'
            WHEN changed IS NULL THEN 'unhashed' WHEN changed AND older THEN 'stale_source' WHEN changed THEN 'pending'
            WHEN differing != '' THEN 'hidden_drift' ELSE 'in_sync' END AS status,
       differing
FROM compared
