-- CRM rows under the person dimension's names.
WITH mapped AS (
    SELECT feed_id, nullif(trim(given_name, ' '), '') AS first_name, nullif(trim(family_name, ' '), '') AS last_name,
           job_title AS title, avatar AS photo_url,
           if(regexp_full_match(rating, ' *-?[0-9]+(\.[0-9]+)? *'), try_cast(rating AS DOUBLE), NULL) AS score,
           nullif(translate(trim(member_ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS data_key,
           fingerprint AS data_hash, changed_at AS load_time
    FROM crm_feed
)
SELECT feed_id, nullif(concat_ws(' ', first_name, last_name), '') AS full_name, * EXCLUDE (feed_id),
       load_time AS updated_at
FROM mapped
