-- uses: registry_entries
WITH RECURSIVE entries AS (
    SELECT entity_id, regexp_replace(cnpj, '\D', '', 'g') AS company, lower(trade_name) AS name FROM registry_entries
), links AS (
    SELECT a.entity_id, b.entity_id AS other FROM entries AS a JOIN entries AS b USING (name)
    UNION
    SELECT a.entity_id, b.entity_id FROM entries AS a JOIN entries AS b USING (company) WHERE length(company) = 14
), reachable AS (
    SELECT entity_id, entity_id AS other FROM entries
    UNION
    SELECT reachable.entity_id, links.other FROM reachable JOIN links ON links.entity_id = reachable.other
)
SELECT entity_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY entity_id
