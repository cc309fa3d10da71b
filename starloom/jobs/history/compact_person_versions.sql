-- Runs of adjoining versions with one hash.
WITH marked AS (
    SELECT *, (data_key IS NOT NULL AND lag(valid_from) OVER chain IS NOT NULL AND lag(data_hash) OVER chain = data_hash
               AND lag(valid_to) OVER chain = valid_from - 1) IS NOT TRUE AS starts
    FROM dim_person WINDOW chain AS (PARTITION BY data_key ORDER BY valid_from, person_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY data_key ORDER BY valid_from, person_id) AS run_no FROM marked
)
SELECT person_id, last_value(person_id) OVER run AS survivor_id, data_key,
       first_value(valid_from) OVER run AS valid_from, last_value(valid_to) OVER run AS valid_to,
       count(*) OVER run AS run_length
FROM numbered
WINDOW run AS (PARTITION BY data_key, run_no ORDER BY valid_from, person_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
