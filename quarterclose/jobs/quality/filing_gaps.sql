-- uses: attributed_lines
WITH filed AS (
    SELECT DISTINCT entity_id, quarter_index FROM attributed_lines
), published AS (
    SELECT period, quarter_index, row_number() OVER (ORDER BY quarter_index) AS place
    FROM attributed_lines GROUP BY period, quarter_index
), missed AS (
    SELECT *, place - row_number() OVER (PARTITION BY entity_id ORDER BY place) AS gap
    FROM (SELECT entity_id, min(quarter_index) AS first_filed FROM filed GROUP BY entity_id)
    JOIN published ON quarter_index > first_filed
    ANTI JOIN filed USING (entity_id, quarter_index)
)
SELECT entity_id, arg_min(period, place) AS first_missing, arg_max(period, place) AS last_missing,
    count(*)::INT AS n_missing, max(place) < (SELECT max(place) FROM published) AS resumed
FROM missed
GROUP BY entity_id, gap
