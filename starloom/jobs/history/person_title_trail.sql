-- Each key's ids and titles, newest first.
SELECT data_key, count(*) AS versions,
       list(person_id ORDER BY valid_from DESC NULLS LAST, person_id DESC) AS version_ids,
       coalesce(string_agg(title, ' < ' ORDER BY valid_from DESC NULLS LAST, person_id DESC), '') AS title_trail
FROM dim_person WHERE data_key IS NOT NULL GROUP BY data_key
