-- uses: clean_movement_rows
WITH quarters AS (
    SELECT workbook, entity_id, year * 4 + quarter AS place, printf('%dT%04d', quarter, year) AS label,
        first(trade_name ORDER BY row_id) AS trade_name
    FROM clean_movement_rows
    WHERE entity_id IS NOT NULL AND trade_name IS NOT NULL AND quarter <> 9
    GROUP BY workbook, entity_id, year, quarter
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY workbook, entity_id ORDER BY place)
        - row_number() OVER (PARTITION BY workbook, entity_id, trade_name ORDER BY place) AS island
    FROM quarters
)
SELECT workbook, entity_id,
    row_number() OVER (PARTITION BY workbook, entity_id ORDER BY min(place))::INT AS spell_no,
    trade_name, arg_min(label, place) AS first_period, arg_max(label, place) AS last_period,
    count(*)::INT AS n_quarters,
    max(place) = max(max(place)) OVER (PARTITION BY workbook, entity_id) AS is_current
FROM islands
GROUP BY workbook, entity_id, trade_name, island
