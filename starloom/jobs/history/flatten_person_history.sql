-- The entries of the history lists.
SELECT person_id, entry_no, len(history)::INT AS entries, entry.data_hash AS data_hash, entry.title AS title,
       entry.organization_id AS organization_id, entry.load_time AS load_time,
       lag(entry.title) OVER (PARTITION BY person_id ORDER BY entry_no) AS previous_title,
       entry_no > 0 AND entry.title IS DISTINCT FROM previous_title AS title_changed
FROM (SELECT person_id, history, unnest(history) AS entry, generate_subscripts(history, 1)::INT - 1 AS entry_no
      FROM dim_person)
