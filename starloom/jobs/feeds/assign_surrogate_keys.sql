-- Known ids, and new ones counted up in the order of the lanes.
WITH keys AS (
    SELECT data_key, max(person_contact_id) AS known_id, known_id IS NULL AS is_new
    FROM (SELECT DISTINCT data_key FROM contact_feed WHERE data_key IS NOT NULL) LEFT JOIN fact_contact USING (data_key)
    GROUP BY data_key
)
SELECT *, if(is_new, (SELECT coalesce(max(person_contact_id), 0) FROM fact_contact)
                     + row_number() OVER (PARTITION BY is_new ORDER BY md5(data_key)[2:4], data_key), NULL) AS new_id
FROM keys
