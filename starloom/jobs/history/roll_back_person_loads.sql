-- What becomes of each dim_person row when the loads from 2022-07-01 on are undone.
WITH states AS (
    SELECT person_id, data_hash, title, load_time FROM hist_person
    UNION ALL
    SELECT person_id, e.data_hash, e.title, e.load_time FROM (SELECT person_id, unnest(history) AS e FROM dim_person)
), earlier AS (
    FROM states WHERE load_time < '2022-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY person_id ORDER BY load_time DESC, data_hash DESC NULLS LAST, title DESC NULLS LAST) = 1
), judged AS (
    SELECT person_id, d.data_key, d.valid_from,
           CASE WHEN d.created_at >= '2022-07-01' THEN 'removed'
                WHEN d.load_time IS NULL OR d.load_time < '2022-07-01' THEN 'kept'
                WHEN e.load_time IS NOT NULL THEN 'restored'
                ELSE 'unrecoverable' END AS outcome,
           CASE outcome WHEN 'removed' THEN NULL WHEN 'restored' THEN e.data_hash ELSE d.data_hash END AS data_hash,
           CASE outcome WHEN 'removed' THEN NULL WHEN 'restored' THEN e.title ELSE d.title END AS title,
           CASE outcome WHEN 'removed' THEN NULL WHEN 'restored' THEN e.load_time ELSE d.load_time END AS load_time,
           CASE WHEN outcome != 'removed' AND d.valid_to < '2022-06-30' THEN d.valid_to END AS valid_to
    FROM dim_person d LEFT JOIN earlier e USING (person_id)
), latest AS (
    SELECT data_key, person_id AS replacement_id FROM judged WHERE outcome != 'removed'
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY valid_from DESC NULLS LAST, person_id DESC) = 1
), mentions AS (
    SELECT person_id, count(*) AS fact_rows
    FROM (SELECT person_contact_id, person_id FROM fact_contact
          UNION SELECT person_contact_id, contact_id FROM fact_contact)
    GROUP BY person_id
)
SELECT person_id, outcome, data_hash, title, load_time, valid_to,
       CASE WHEN outcome = 'removed' THEN replacement_id END AS replacement_id, coalesce(fact_rows, 0) AS fact_rows
FROM judged LEFT JOIN latest USING (data_key) LEFT JOIN mentions USING (person_id)
