-- The least key spreads along the links until nothing changes.
WITH RECURSIVE mentions AS (
    SELECT translate(trim(member_ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS member,
           translate(trim(link, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS other
    FROM (SELECT member_ref, unnest(list_append(linked_refs, member_ref)) AS link FROM crm_feed)
    WHERE member != '' AND other != ''
), links AS (
    FROM mentions UNION SELECT other, member FROM mentions
), masters(data_key, master_key) USING KEY (data_key) AS (
    SELECT member, least(member, min(other)) FROM links GROUP BY member
    UNION ALL
    SELECT other, min(m.master_key)
    FROM masters m JOIN links ON member = m.data_key JOIN recurring.masters known ON known.data_key = other
    WHERE m.master_key < known.master_key GROUP BY other
)
SELECT data_key, master_key, count(*) OVER (PARTITION BY master_key) AS group_size,
       min(open_id) OVER (PARTITION BY master_key) AS master_person_id
FROM masters
LEFT JOIN (SELECT data_key, min(person_id) AS open_id FROM dim_person WHERE valid_to IS NULL GROUP BY ALL)
    USING (data_key)
