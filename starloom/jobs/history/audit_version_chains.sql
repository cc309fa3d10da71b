-- Faulty chains, found by comparing every version with the next.
WITH keyed AS (
    FROM (SELECT 'dim_person' AS table_name, person_id AS id, data_key, valid_from, valid_to FROM dim_person
          UNION ALL SELECT 'fact_contact', person_contact_id, data_key, valid_from, valid_to FROM fact_contact)
    SELECT *, valid_from IS NOT NULL AND (valid_to < valid_from) IS NOT TRUE AS sound WHERE data_key IS NOT NULL
), paired AS (
    SELECT *, if(sound, lead(valid_from) OVER (PARTITION BY table_name, data_key, sound ORDER BY valid_from, id), NULL)
                  AS next_from
    FROM keyed
)
SELECT table_name, data_key, count(*) AS versions, count(*) FILTER (valid_to IS NULL) AS open_rows,
       count(*) FILTER (valid_from IS NULL) AS undated, count(*) FILTER (valid_to < valid_from) AS inverted,
       count(next_from) FILTER (valid_to IS NULL OR valid_to >= next_from) AS overlap_pairs,
       count(*) FILTER (next_from - valid_to > 1) AS gap_pairs,
       coalesce(sum(next_from - valid_to - 1) FILTER (next_from - valid_to > 1), 0)::BIGINT AS gap_days
FROM paired GROUP BY table_name, data_key
HAVING open_rows > 1 OR undated > 0 OR inverted > 0 OR overlap_pairs > 0 OR gap_pairs > 0
