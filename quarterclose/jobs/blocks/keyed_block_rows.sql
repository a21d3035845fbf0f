-- Stored rows that have an operator and a period, with their file's folder, block, rank and total.
-- uses: block_versions, plain_numbers
SELECT block_rows.*, folder, block, recency, n_versions, whole AS entity_id, trimestre AS period,
    coalesce(CASE block WHEN 'underwriting' THEN resultado WHEN 'other_operating' THEN aux_res_bru
        WHEN 'operating_adjustment' THEN x ELSE resultado_final END, 0) AS total
FROM block_rows JOIN block_versions USING (file_id) JOIN plain_numbers ON text = reg_ans
WHERE whole IS NOT NULL AND trimestre IS NOT NULL
