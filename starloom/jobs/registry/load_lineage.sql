-- A breadth-first search from every table that feeds another.
WITH RECURSIVE loads AS (
    SELECT DISTINCT source_data, target_data FROM ctrl_source JOIN ctrl_target USING (target_id)
), paths(upstream, target_data, hops) USING KEY (upstream, target_data) AS (
    SELECT source_data, target_data, 1 FROM loads
    UNION ALL
    SELECT DISTINCT p.upstream, l.target_data, p.hops + 1
    FROM paths p JOIN loads l ON l.source_data = p.target_data
    ANTI JOIN recurring.paths known ON known.upstream = p.upstream AND known.target_data = l.target_data
)
SELECT p.target_data, p.upstream, p.hops, p.upstream NOT IN (SELECT target_data FROM ctrl_target) AS is_raw,
       back.hops IS NOT NULL AS is_cyclic
FROM paths p LEFT JOIN paths back ON back.upstream = p.target_data AND back.target_data = p.upstream
