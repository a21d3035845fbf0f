-- uses: typed_lines
SELECT landed_at::DATE AS landed_date, period, count(*) AS n_lines, count(*) - count(entity_id) AS n_without_entity,
    (landed_date - last_day(make_date(period[3:6]::INT, period[1]::INT * 3, 1)))::INT AS days_after_quarter
FROM typed_lines
WHERE origin = 'ledger'
GROUP BY landed_date, period
