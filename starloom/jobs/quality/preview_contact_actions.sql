-- What each load type would do to fact_contact.
WITH batch AS (
    SELECT * FROM contact_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), matches AS (
    SELECT b.data_key, d.valid_to IS NULL AS is_open, (d.data_hash != b.data_hash) IS TRUE AS changed,
           (is_open AND changed AND d.valid_from < b.load_time::DATE - 1) IS TRUE AS aged
    FROM fact_contact d JOIN batch b ON d.data_key = b.data_key
), totals AS (
    SELECT count(*) FILTER (changed) AS changed_rows, count(*) FILTER (changed AND is_open) AS changed_open,
           count(*) FILTER (aged) AS aged_rows, count(DISTINCT data_key) AS known,
           count(DISTINCT data_key) FILTER (is_open) AS open_keys,
           count(DISTINCT data_key) FILTER (is_open AND NOT aged) AS left_open,
           (SELECT count(*) FROM batch) AS taken, (SELECT count(*) FROM batch WHERE data_key IS NULL) AS keyless
    FROM matches
)
SELECT scd_type,
       taken - CASE scd_type WHEN 2 THEN left_open WHEN 3 THEN known WHEN 6 THEN open_keys - keyless
                             ELSE open_keys END AS inserted,
       CASE WHEN scd_type = 2 THEN changed_open - aged_rows WHEN scd_type IN (3, 6) THEN changed_rows
            ELSE changed_open END AS overwritten,
       if(scd_type = 2, aged_rows, 0) AS closed, if(scd_type IN (4, 5), aged_rows, 0) AS archived
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS scd_type FROM totals)
