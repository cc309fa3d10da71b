-- Each id's distinct states in order.
WITH states AS (
    SELECT person_id, load_time, data_hash, title, bool_or(present) AS is_current,
           count(*) FILTER (NOT present) AS archived_copies
    FROM (SELECT *, true AS present FROM dim_person UNION ALL BY NAME SELECT *, false AS present FROM hist_person)
    WHERE load_time IS NOT NULL GROUP BY ALL
)
SELECT person_id, row_number() OVER in_order AS state_no, load_time, lead(load_time) OVER in_order AS replaced_at,
       data_hash, title, is_current, archived_copies
FROM states
WINDOW in_order AS (PARTITION BY person_id ORDER BY load_time, is_current, data_hash NULLS FIRST, title NULLS FIRST)
