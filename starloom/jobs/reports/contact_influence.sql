-- Ten iterations of weighted PageRank, as the textbook has them.
WITH RECURSIVE links AS (
    SELECT person_id AS src, contact_id AS dst,
           max(relationship_score) / sum(max(relationship_score)) OVER (PARTITION BY person_id) AS part
    FROM fact_contact
    WHERE valid_to IS NULL AND person_id != contact_id AND relationship_score > 0 AND relationship_score <= 1
    GROUP BY person_id, contact_id
), nodes AS (
    SELECT id, count(*) OVER () AS n, bool_and(receives) AS dangling, count(*) FILTER (receives) AS incoming
    FROM (SELECT src AS id, false AS receives FROM links UNION ALL SELECT dst, true FROM links) GROUP BY id
), ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS influence FROM nodes
    UNION ALL
    SELECT iteration + 1, id, n, dangling, incoming,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dangling, influence, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (SELECT dst, sum(influence * part) AS received FROM ranks JOIN links ON src = id GROUP BY dst) ON dst = id
    WHERE iteration < 10
)
SELECT id AS person_id, influence, incoming FROM ranks WHERE iteration = 10
