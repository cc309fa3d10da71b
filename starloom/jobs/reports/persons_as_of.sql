-- Each key's version on the day.
SELECT data_key, person_id, full_name, title, platform_id, organization_id, valid_from, valid_to,
       count(*) OVER (PARTITION BY data_key) AS candidates
FROM dim_person
WHERE data_key IS NOT NULL AND DATE '2022-03-31' BETWEEN valid_from AND coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY valid_from DESC, person_id DESC) = 1
