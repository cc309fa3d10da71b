-- The new end of every version.
WITH chained AS (
    SELECT *, person_id = max(person_id) OVER (PARTITION BY data_key, valid_from) AS remains
    FROM dim_person WHERE data_key IS NOT NULL AND valid_from IS NOT NULL
)
SELECT person_id, data_key, valid_from, valid_to AS old_valid_to,
       coalesce(lead(valid_from) OVER (PARTITION BY data_key ORDER BY valid_from) - 1,
                if(valid_to < valid_from, valid_from, valid_to)) AS new_valid_to,
       if(new_valid_to IS DISTINCT FROM valid_to, 'repaired', 'kept') AS outcome
FROM chained WHERE remains
UNION ALL SELECT person_id, data_key, valid_from, valid_to, NULL, 'dropped' FROM chained WHERE NOT remains
UNION ALL SELECT person_id, data_key, valid_from, valid_to, valid_to, 'skipped'
          FROM dim_person WHERE data_key IS NULL OR valid_from IS NULL
