-- Versions expanded to their days of 2022, and counted.
SELECT data_date, platform_id, count(*) AS versions, count(DISTINCT data_key) AS persons,
       count(DISTINCT data_key) FILTER (viewable) AS viewable_persons
FROM (SELECT DATE '2022-01-01' + range::INT AS data_date FROM range(365))
JOIN dim_person ON data_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
WHERE data_key IS NOT NULL AND platform_id IS NOT NULL GROUP BY ALL
