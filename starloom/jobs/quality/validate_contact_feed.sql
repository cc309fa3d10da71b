-- The first rule that each distinct delivery breaks.
SELECT feed_id, data_key, load_time,
       CASE WHEN coalesce(trim(data_key, ' '), '') = '' THEN 'no_key'
            WHEN data_hash IS NULL THEN 'no_hash'
            WHEN load_time IS NULL THEN 'no_time'
            WHEN (person_id IN (SELECT person_id FROM dim_person)
                  AND contact_id IN (SELECT person_id FROM dim_person)) IS NOT TRUE THEN 'unknown_person'
            WHEN platform_id IS NOT NULL AND (platform_id IN (SELECT platform_id FROM ref_platform)) IS NOT TRUE
                THEN 'unknown_platform'
            WHEN isnan(relationship_score) OR relationship_score NOT BETWEEN 0 AND 1 THEN 'bad_score'
            ELSE 'accepted' END AS verdict,
       copies
FROM (SELECT *, count(*) AS copies FROM contact_feed GROUP BY ALL)
