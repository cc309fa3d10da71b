-- Repeated keys, with conflicts found by pairing feed rows and open rows.
WITH repeated AS (
    SELECT data_key, count(*) AS feed_rows, count(DISTINCT feed_id) AS distinct_rows,
           count(DISTINCT data_hash) AS hashes
    FROM contact_feed WHERE data_key IS NOT NULL GROUP BY data_key HAVING count(*) > 1
), conflicts AS (
    SELECT d.data_key
    FROM fact_contact d JOIN contact_feed f ON f.data_key = d.data_key AND f.data_hash != d.data_hash
    WHERE valid_to IS NULL GROUP BY d.data_key, person_contact_id HAVING count(*) > 1
)
SELECT *, CASE WHEN open_rows = 0 THEN 'double_insert' WHEN data_key IN (FROM conflicts) THEN 'conflict'
               ELSE 'harmless' END AS effect
FROM (SELECT *, (SELECT count(*) FROM fact_contact d WHERE d.data_key = r.data_key AND valid_to IS NULL) AS open_rows
      FROM repeated r)
